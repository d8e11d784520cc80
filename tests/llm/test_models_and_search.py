"""Vector search against brute force, tool-call linking, and the classifiers on held-out texts."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from orderlake.llm import quality_classifier, tool_calls, toxicity, vector_search
from orderlake.llm.corpus import BATCH_SETTING
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_top_k_equals_brute_force_with_ties(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-200, 200) for _ in range(8)]) for i in range(700)]
    rows += [(i, [90] * 8) for i in range(700, 1000)] + [(1001, [5, 5]), (1002, None), (1003, [1, None])]
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    found = vector_search.exact_top_k(table.filter("id % 50 = 0"), table, k=5, block_size=7, enough=20).collect()
    usable = {i: v + [0] * (8 - len(v)) for i, v in rows if v and None not in v}
    expected = set()
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.exact_top_k(table.filter("false"), table.filter("false")).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}}, "required": ["a"]}}
    calls = spark.createDataFrame([  # made-up calls
        (1, 1, 0, "x", "add", '{"b": 1.5, "a": 1}', ["y"]), (1, 1, 1, "y", "add", '{"a": "1", "c": 2}', None),
        (1, 3, 0, "x", "add", '{"a": 1}', None), (1, 3, 1, "p", "add", "[1]", ["q"]), (1, 3, 2, "q", "sub", "{}", ["p"]),
        (2, 1, 0, None, "add", None, None)],
        "conversation long, turn long, position int, call_id string, name string, arguments string, waits_for array<string>")
    results = spark.createDataFrame([(1, 2, "x", "2.5"), (1, 2, "y", None), (3, 1, "z", "lost")],
                                    "conversation long, turn long, call_id string, content string")
    rows = {(r["conversation"], r["turn"], r["position"]): r
            for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert len(rows) == 6
    assert (rows[1, 1, 0]["step"], rows[1, 1, 1]["step"]) == (1, 0)
    assert rows[1, 1, 0]["canonical"] == json.dumps(
        {"arguments": {"a": 1, "b": 1.5}, "id": "x", "name": "add", "result": "2.5"}, separators=(",", ":"))
    assert rows[1, 1, 0]["problems"] == []
    assert set(rows[1, 1, 1]["problems"]) == {"a is no integer", "unexpected c"}
    assert "repeated identifier" in rows[1, 3, 0]["problems"]
    assert "waits in vain" in rows[1, 3, 1]["problems"] and "arguments are no JSON object" in rows[1, 3, 1]["problems"]
    assert "unknown tool" in rows[1, 3, 2]["problems"] and "no identifier" in rows[2, 1, 0]["problems"]
    assert tool_calls.orphan_results(calls, results).count() == 1


def plain_steps(waits):
    """Steps by settling one call after another: one more than the latest call waited for."""
    steps, changed = {}, True
    while changed:
        changed = False
        for call, needed in waits.items():
            if call not in steps and all(n in steps for n in needed):
                steps[call] = 1 + max((steps[n] for n in needed), default=-1)
                changed = True
    return steps


@pytest.mark.parametrize("row_links", [2_000, 12])
def test_steps_equal_a_plain_ordering(spark, monkeypatch, row_links):
    monkeypatch.setattr(tool_calls, "ROW_LINKS", row_links)
    rng, turns = random.Random(5), {}
    for turn in range(12):
        # Made-up calls in any order. Some wait in a circle or for a call that doesn't exist.
        ids = [f"{turn}-{i}" for i in rng.sample(range(20), rng.randint(1, 20))]
        turns[turn] = {call: rng.sample(ids[:i], min(i, rng.randint(0, 2))) for i, call in enumerate(ids)}
        if turn % 3 == 0:
            turns[turn][ids[len(ids) // 2]] = [rng.choice([ids[-1], "lost"])]
    calls = spark.createDataFrame([(1, call, turn, needed) for turn, waits in turns.items() for call, needed in waits.items()],
                                  "conversation long, call_id string, turn long, waits_for array<string>")
    expected = {call: step for waits in turns.values() for call, step in plain_steps(waits).items()}
    assert max(expected.values()) > 1 and len(expected) < calls.count()
    assert {r["call_id"]: r["step"] for r in tool_calls.call_steps(calls).collect()} == expected


def test_a_long_chain_of_calls_takes_no_job_for_each_link(spark):
    calls = spark.createDataFrame([(1, str(i), 1, [str(i + 1)] if i < 999 else []) for i in range(1000)],
                                  "conversation long, call_id string, turn long, waits_for array<string>")
    start = time.perf_counter()
    assert {int(r["call_id"]): r["step"] for r in tool_calls.call_steps(calls).collect()} == {i: 999 - i for i in range(1000)}
    assert time.perf_counter() - start < 60


def test_arguments_are_checked_against_whole_schemas(spark):
    place = {"type": "object", "properties": {"city": {"type": "string", "minLength": 2}}, "required": ["city"]}
    tools = {"find": {"type": "object", "properties": {
        "unit": {"enum": ["km", 1, None]}, "limit": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 9},
        "tags": {"type": "array", "items": {"type": "string"}, "maxItems": 2}, "place": place,
        "stops": {"type": "array", "items": place}, "free": {"type": "object"}}}}
    cases = {  # made-up arguments
        '{"unit": "km", "limit": null, "tags": ["a"], "place": {"city": "Ulm"}, "stops": [], "free": {"x": 1}}': [],
        '{"unit": 1.0, "limit": 8}': [], '{"unit": null}': [],
        '{"unit": "mi", "limit": 0}': ['unit is none of ["km", 1, null]', "limit is below 1"],
        '{"limit": 9}': ["limit is not below 9"], '{"limit": "9"}': ["limit is no integer or null"],
        '{"tags": ["a", 2, "c"]}': ["tags has more items than 2", "tags[1] is no string"],
        '{"place": {"town": 1}}': ["missing place.city", "unexpected place.town"],
        '{"stops": [{"city": "Ulm"}, {"city": "U"}, 3]}': ["stops[1].city is shorter than 2", "stops[2] is no object"],
    }
    rows = spark.createDataFrame([(text,) for text in cases], "arguments string").select(
        "arguments", tool_calls.argument_problems(tools, F.lit("find"), F.col("arguments")).alias("problems")).collect()
    assert {row["arguments"]: row["problems"] for row in rows} == cases
    with pytest.raises(ValueError, match="pattern"):
        tool_calls.argument_problems({"find": {"properties": {"a": {"pattern": "x"}}}}, F.lit("find"), F.lit("{}"))


def test_quality_classifier_on_unseen_texts(spark):
    def text(i):
        good = prose(80 + i, i)
        return good if i % 2 else " ".join(w + "###" for w in good.split()) if i % 4 else (good.split()[0] + " ") * 90
    docs = documents(spark, [text(i) for i in range(160)] + ODD_TEXTS).select(
        "doc_id", quality_classifier.document_statistics("text").alias("statistics"), (F.col("doc_id") % 2).alias("label"))
    model = quality_classifier.fit_quality(docs.filter("doc_id < 120"))
    scored = docs.select("doc_id", quality_classifier.quality_score(F.col("statistics"), model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    unseen = [r for r in scored if 120 <= r["doc_id"] < 160]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in unseen) >= 38


def test_disguised_words_are_restored_in_other_alphabets(spark):
    words = "старый мост закрыт стена żółty most zamknięty παλιά γέφυρα eski köprü".split()
    model = toxicity.character_model(documents(spark, [" ".join(words)] * 30)).scorer()
    assert [toxicity.restore(token, model) for token in ("сссстарый", "м о с т", "żżżółty", "γγγέφυρα", "köööprü")] == [
        "старый", "мост", "żółty", "γέφυρα", "köprü"]


def test_examples_are_sampled_by_hash(spark):
    docs = documents(spark, [prose(20, i) for i in range(400)])
    examples = docs.select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("label"))
    few, all_of_them = (toxicity.fit_toxicity(docs, examples, max_examples=n, min_evidence=0.0) for n in (40, 4000))
    assert 0 < len(few.evidence) < len(all_of_them.evidence)


def test_toxicity_sees_through_disguise(spark):
    # An invented insult stands for toxic wording.
    def text(i):
        return prose(60, i) + (" you blorgat and blorgats " if i % 4 == 0 else " fine ") + prose(30, i + 1)
    texts = [text(i) for i in range(240)]
    hidden = [prose(30, 1) + end + prose(20, 2) for end in (" bl0rg4t ", " b l o r g a t ", " blooorgat ", " harbour ")]
    docs = documents(spark, texts + hidden + ODD_TEXTS)
    examples = docs.filter("doc_id < 240").select("doc_id", "text", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = toxicity.fit_toxicity(docs, examples)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity.toxicity_score("text", model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in (240, 241, 242)) > 0.5 > scores[243]
    assert max(scores[i] for i in range(244, 244 + len(ODD_TEXTS))) < 0.5


def test_letter_counts_do_not_depend_on_batches(spark):
    docs = documents(spark, [prose(30, n) for n in range(40)]).coalesce(1)
    before, models = spark.conf.get(BATCH_SETTING), []
    try:
        for rows in ("10000", "7"):
            spark.conf.set(BATCH_SETTING, rows)
            models.append([column.tolist() for column in toxicity.character_model(docs).triples])
    finally:
        spark.conf.set(BATCH_SETTING, before)
    assert models[0] == models[1]
