"""People analytics on hand-built credits responses (names and ids are made up for the test)."""

import datetime as dt
import itertools
import json
import random

from reelhouse.plans import credits

T0 = dt.datetime(2024, 1, 1)


def credits_table(spark, casts, crews=None, extra=()):
    crews = crews or {}
    rows = []
    for movie, cast in casts.items():
        payload = {"id": movie, "cast": [{"id": p, "name": f"p{p}", "character": "", "order": i, "gender": 0}
                                          for i, p in enumerate(cast)],
                   "crew": [{"id": p, "name": f"p{p}", "job": "Director", "department": "Directing"}
                            for p in crews.get(movie, [])]}
        rows.append((movie, T0, 200, json.dumps(payload)))
    rows.extend(extra)
    return spark.createDataFrame(rows, "movie_id long, fetched_at timestamp_ntz, http_status int, payload string")


def union_find_components(casts, crews):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for movie in casts:
        people = list(casts[movie]) + list(crews.get(movie, []))
        for p in people:
            find(p)
        for a, b in zip(people, people[1:]):
            parent[find(a)] = find(b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    casts = {m: rnd.sample(range(1, 120), rnd.randint(1, 4)) for m in range(1, 60)}
    crews = {m: [rnd.randint(1, 150)] for m in range(1, 60, 3)}
    got = {r.person_id: (r.component_id, r.size) for r in
           credits.person_components(credits_table(spark, casts, crews), spark).collect()}
    assert got == union_find_components(casts, crews)


def test_co_star_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    casts = {m: rnd.sample(range(1, 15), rnd.randint(2, 5)) for m in range(1, 40)}
    casts[40] = [1, 1, 2]  # a person listed twice in one cast counts once for that movie
    got = {(r.person_a, r.person_b): r.shared for r in credits.co_star_pairs(credits_table(spark, casts)).collect()}
    counts = {}
    for cast in casts.values():
        for a, b in itertools.combinations(sorted(set(cast)), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == {k: v for k, v in counts.items() if v >= 2}


def test_latest_good_credits_win(spark):
    newer_error = (1, T0 + dt.timedelta(days=1), 404, '{"success":false}')
    newer_truncated = (1, T0 + dt.timedelta(days=2), 200, '{"id":1,"cast":[{"id":')
    table = credits_table(spark, {1: [7, 8]}, extra=[newer_error, newer_truncated])
    rows = credits.cast_members(table).orderBy("position").collect()
    assert [(r.position, r.person_id, r.cast_order) for r in rows] == [(0, 7, 0), (1, 8, 1)]


def test_components_of_a_long_chain(spark):
    # movie m links person m and person m + 1: one path of 300 people, numbered out of order
    order = list(range(300))
    random.Random(2).shuffle(order)
    casts = {m: [order[m] + 1, order[m + 1] + 1] for m in range(299)}
    got = {r.person_id: (r.component_id, r.size) for r in
           credits.person_components(credits_table(spark, casts), spark).collect()}
    assert set(got.values()) == {(1, 300)} and len(got) == 300
