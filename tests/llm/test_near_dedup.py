"""Near-duplicate groups and connected components against brute force."""

import random
import re

from orderlake.llm import near_dedup
from orderlake.llm.components import connected_components
from orderlake.llm.near_dedup import near_duplicates
from tests.llm.texts import ODD_TEXTS, documents, prose


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(edges, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def edited(text, edits, seed):
    rng = random.Random(seed)
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    unique = [" ".join(f"{w}{i % 7}" for i, w in enumerate(prose(150, s).split())) for s in range(12)]
    texts = [*ODD_TEXTS, *unique]
    for s, text in enumerate(unique[:8]):  # copies at distances around the limit, and chains of edits
        texts += [edited(text, edits, 10 * s + edits) for edits in (0, 1, 3, 4, 5, 6, 8)]
        chain = text
        for step in range(4):
            chain = edited(chain, 2, 100 + step)
            texts.append(chain.upper() if step % 2 else chain)
    texts += [unique[0] + " " + unique[1], unique[9] + " tail one", unique[9] + " tail two"]
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(links, range(len(texts)))
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == dict(enumerate(map(len, sets)))


def test_a_family_just_under_the_limit_in_small_blocks(spark, monkeypatch):
    """Texts that share a passage, nearly all too different to be linked, over many blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    shared = " ".join(f"{w}{i}" for i, w in enumerate(prose(120, 5).split()))
    texts = [shared + " " + " ".join(f"own{n}x{i}" for i in range(14 + n % 12)) for n in range(60)]
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(60) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(links, range(60))
    assert 1 < len(set(expected.values())) < 60
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()} == expected


def test_rows_without_a_key_are_linked_with_nothing(spark):
    text = prose(40, 1)
    docs = spark.createDataFrame([(None, text), (5, text), (9, text), (3, None)], "doc_id long, text string")
    rows = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert rows == {(None, None), (5, 5), (9, 5), (3, 3)}


def test_no_documents(spark):
    assert near_duplicates(documents(spark, ["x"]).filter("false")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(200, n) for n in range(201, 260)] + [(7, 7), (8, 9), (9, 8)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(edges)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    expected = groups([(a, b) for a, b in edges if a in nodes], nodes)
    rows = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["component"] for r in rows} == expected and len(rows) == len(expected)
