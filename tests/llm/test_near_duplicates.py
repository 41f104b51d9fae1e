"""Near-duplicate groups against all pairs compared in full."""

import random
import re

from pagetally.llm import components as components_module
from pagetally.llm.components import components
from pagetally.llm.near_duplicates import between_components, near_duplicates, one_per_group


def brute_force(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    texts = {}
    for base in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 5, 40, 120]))]
        for copy in range(draw.choice([1, 2, 40])):
            changed = [w if draw.random() > 0.02 else f"n{draw.randrange(99)}" for w in words]
            texts[len(texts)] = " ".join(changed).upper() if copy % 2 else "\n".join(changed)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_a_pair_is_compared_where_it_shares_a_bucket(spark):
    # The signature bytes of band 0 agree by chance, its keys do not: the pair meets in band 1 alone.
    members = [(1, 77, node, node, b"ab", [node, 77], [5, 6, 7], node == 1, 1) for node in (1, 2)]
    columns = "band long, key long, node long, component long, bytes binary, bands array<long>, found array<long>, main boolean, blocks long"
    got = between_components(spark.createDataFrame(members, columns), least=0.5, bands=2, rows=1, percent=75)
    assert [tuple(r) for r in got.collect()] == [(1, 2)]


def test_odd_rows(spark, odd_documents):
    got = sorted((tuple(r) for r in near_duplicates(odd_documents).collect()), key=repr)
    groups = {doc: (component, kept) for doc, _, component, kept in got}
    assert len(got) == 12
    assert groups[2] == groups[3] == (1, False) and groups[None] == (None, True)
    assert all(groups[doc] == (doc, True) for doc in (1, 4, 5, 6, 7, 8, 9, 10))
    assert {r.doc_id for r in one_per_group(odd_documents).collect()} == {None, 1, 4, 5, 6, 7, 8, 9, 10}
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 260))}


def test_components_take_no_step_once_only_stars_are_left(spark, monkeypatch):
    taken = []
    step = components_module.small_star
    monkeypatch.setattr(components_module, "small_star", lambda edges: taken.append(1) or step(edges))
    found = lambda links: {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found([(1, n) for n in range(2, 9)]) == dict.fromkeys(range(1, 9), 1) and not taken
    assert found([(1, 3), (2, 3)]) == dict.fromkeys((1, 2, 3), 1) and taken
