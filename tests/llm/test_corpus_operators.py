"""Corpus operators against brute force, exact round trips and held-out accuracy, on small texts made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from matchform.llm import licenses, quality, toxicity
from matchform.llm.byte_bpe import encode, load_ranks
from matchform.llm.decontamination import FMIndex, decontaminate
from matchform.llm.fingerprints import anchors, fingerprint, likeness
from matchform.llm.jaccard_join import may_have_partner, near_duplicates, shingle_sets, signature, similar_by_shared
from matchform.llm.licenses import scan_licenses
from matchform.llm.line_dedup import dedup_lines
from matchform.llm.quality import score_quality
from matchform.llm.repeats import is_repeated, repeated_hashes
from matchform.llm.secrets import candidates, scan_secrets, train
from matchform.llm.substring_dedup import dedup_passages
from matchform.llm.words import mix

BITS = 20


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base = _words(rng, 120)
    out: dict[int, str | None] = {1: " ".join(base), 2: " ".join(base), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "one"}
    for i in range(10, 30):
        own = base[:]
        for _ in range(i % 7):
            own[rng.randrange(len(own))] = "changed"
        out[i] = " ".join(own[:60]) + "\n" + " ".join(own[60:])
    for i in range(30, 50):
        out[i] = "A shared first line\n" + " ".join(_words(rng, 80) + base[20 : 20 + i]) + "\n  a SHARED first line "
    out[50] = "tick tock " * 400
    out[51] = "x" * 50_000
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra", 3) for i, t in texts.items()] + [(None, "A shared first line\nwithout an id", "extra", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, drop_keys string, n_lines int").repartition(3)


def test_lines_stay_in_their_first_document(docs, texts):
    got = {r.doc_id: r for r in dedup_lines(docs, filter_bits=BITS).collect()}
    holders: dict[str, set] = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders.setdefault(line.strip().lower(), set()).add(i)
    for i, t in texts.items():
        kept = [x for x in (t or "").split("\n") if len(x.strip()) < 10 or min(holders[x.strip().lower()]) == i]
        assert (got[i].text or "") == "\n".join(kept)
    assert got[None].text == "A shared first line\nwithout an id"
    assert got[1].drop_keys == "extra"


def test_filter_of_repeats_misses_none_and_stays_small(spark):
    hashes = np.random.default_rng(8).integers(0, 2**63, 3000, np.int64)
    df = spark.createDataFrame([(int(h),) for h in [*hashes, *hashes[:500]]], "h long").repartition(3)
    table = repeated_hashes(df, lambda b: iter([b.column(0).to_numpy().view(np.uint64) * np.uint64(2)]), BITS).value
    known = is_repeated(table, hashes.view(np.uint64) * np.uint64(2))
    assert known[:500].all() and known[500:].mean() < 0.1 and len(table) < 1 << (BITS - 3)


def test_passages_stay_where_they_occur_first(docs, texts):
    got = {r.doc_id: r for r in dedup_passages(docs, filter_bits=BITS).collect()}
    seen = set()
    for i, t in sorted(texts.items()):
        words = (t or "").split()
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        assert tuple(got[i].passage_dedup) == (len(words), sum(gone))
        assert (got[i].text or "").split() == [w for w, g in zip(words, gone) if not g]


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (4, 85), (3, 50)])
def test_near_duplicate_groups_equal_brute_force(docs, texts, words, percent):
    got = {r.doc_id: r for r in near_duplicates(docs, words=words, percent=percent, filter_bits=BITS).collect()}
    sets, root = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert {i: (len(sets[i]), find(i)) for i in texts} == {i: (got[i].n_shingles, got[i].component_id) for i in texts}


def test_similarity_needs_only_the_shingles_that_others_hold(spark):
    # Eight shingles in common; those that a set holds alone count in its size and are not listed.
    rows = [(9, list(range(8)), 9, list(range(8))), (10, list(range(8)), 8, list(range(8))), (9, list(range(8)), 10, list(range(8)))]
    sets = spark.createDataFrame(rows, "n long, a array<long>, m long, b array<long>")
    assert [r[0] for r in sets.select(similar_by_shared(80)("n", "a", "m", "b")).collect()] == [True, True, False]


def test_only_sets_with_a_possible_partner_are_moved(spark):
    # Made-up words. A filter of this size is too small for all shingles of the texts, but not for the sets it is to hold.
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(400)]
    texts += [texts[0], texts[1] + " changed"]
    table = may_have_partner(spark.createDataFrame([(t,) for t in texts], "text string"), 4, 85, 16).value
    signs = np.array([signature(s, 85) for s in shingle_sets([t.encode() for t in texts], 4)], np.uint64)
    assert np.flatnonzero(is_repeated(table, mix(signs))).tolist() == [1, 401]


def test_near_duplicates_keep_rows_without_an_id_and_texts_that_share_one(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(_words(rng, 60)) for _ in range(4))
    rows = [(7, a), (7, b), (7, b), (None, c), (None, d), (None, a + " more"), (3, d + " more"), (9, a), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, a), (7, b), (None, c), (3, d + " more"), (None, None)], key=str)


def test_tokens_match_the_public_encoder_and_decode_to_the_text(docs, texts):
    import tiktoken

    from matchform.llm.byte_bpe import PATTERN

    public = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=load_ranks(), special_tokens={})
    for r in encode(docs.where("doc_id is not null"), decode=True).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == public.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded.decode() == (texts[r.doc_id] or "")


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 5, 400)
    index = FMIndex(text)
    for n in (1, 3, 6):
        patterns = np.array([text[i : i + n] for i in range(0, 300, 17)] + [[4] * n])
        first, end = index.search(patterns)
        for p, a, b in zip(patterns, first, end):
            expected = [i for i in range(len(text) - n + 1) if (text[i : i + n] == p).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


@pytest.mark.parametrize("block_chars", [8_000_000, 60])
def test_benchmark_passages_are_cut(spark, docs, block_chars):
    item = "the quick brown fox jumps over the lazy dog while nobody is watching"
    items = spark.createDataFrame([(1, item), (2, "Tiny item!"), (3, None), (4, "")], "item_id int, text string")
    more = spark.createDataFrame([(100, f"Before, {item.upper()}. After", "", 0), (101, "a tiny item, here", "", 0)], docs.schema)
    got = {r.doc_id: r for r in decontaminate(docs.unionAll(more), items, block_chars=block_chars).collect()}
    assert (got[100].text, got[100].contamination.n_hit, got[100].contamination["items"]) == ("Before, . After", 13, ["1"])
    assert (got[101].text, got[101].contamination["items"]) == ("a , here", ["2"])
    assert got[1].contamination.n_hit == 0 and got[4].text is None


def test_toxicity_generalises_to_unseen_spellings(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(_words(rng, 60) + (["grobnak" + rng.choice("abcdefghijk") * 2] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 450").select("doc_id", "toxic"))
    scored, score = toxicity.score(docs, model)
    held = scored.where("doc_id >= 450").select("toxic", score.alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == bool(r.toxic) for r in held]) > 0.95
    blank, score = toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), model)
    assert all(r[0] < 0.5 for r in blank.select(score).collect())


def test_license_phrases_and_changed_notices(spark):
    rows = ["Released UNDER the MIT-License.", "under the mit", "this work was licensed under the gnu general public license version 3", None, ""]
    docs = spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1)
    got = {r.text: r.licenses for r in scan_licenses(docs).collect()}
    assert (got[rows[0]].phrase_starts, got[rows[0]].phrase_labels) == ([1], ["mit"])
    assert got[rows[2]].labels == ["gpl-3"] and got[rows[2]].phrase_labels == []
    assert got[None].labels == got[""].labels == got[rows[1]].phrase_labels == []


def test_license_names_and_versions_must_be_there(spark):
    bodies = {label: (Path(licenses.__file__).parent / f"license_texts/{label}.txt").read_text() for label in licenses.TITLES}
    body = bodies["mit"]
    rows = {
        "Released under the BSD license": "bsd", "licensed under CC BY 4.0": "cc-by", "licensed under CC BY-SA 4.0": "cc-by-sa",
        "This work is licensed under the GNU General Public License version 2": "gpl-2", "Released under the new license": "",
        "before " * 300 + body.replace("documentation", "manual") + " after" * 300: "mit", body[:300]: "",
    } | {text: label for label, text in bodies.items()}
    got = scan_licenses(spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1)).collect()
    assert {r.text: ",".join(r.licenses.labels) for r in got} == rows


def test_quality_separates_prose_from_junk(spark):
    rng = random.Random(9)
    good = [" ".join(_words(rng, 90)) + "." for _ in range(300)]
    bad = [" ".join(w + "$$$" for w in _words(rng, 90)) for _ in range(40)] + [" ".join([w] * 80) for w in _words(rng, 40)]
    docs = spark.createDataFrame([(t, i < 300) for i, t in enumerate(good + bad)] + [("", False), (None, False)], "text string, good boolean")
    scored, score = score_quality(docs)
    assert np.mean([(r.p >= 0.5) == r.good for r in scored.select("good", score.alias("p")).collect()]) > 0.97


def test_copies_train_the_quality_scorer_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "train", lambda texts, good: seen.extend(texts) or np.zeros(quality.BUCKETS + 1))
    score_quality(spark.createDataFrame([("a copied text",)] * 500 + [("another text",)], "text string"), sample=1000)
    assert seen == [b"a copied text", b"another text"]


def test_many_copies_leave_the_quality_scorer_enough_texts(spark):
    rng = random.Random(12)
    good, junk = [" ".join(_words(rng, 90)) + "." for _ in range(3)], [" ".join(w + "$$$" for w in _words(rng, 90)) for _ in range(2)]
    docs = spark.createDataFrame([(t, t in good) for t in good + junk for _ in range(400)], "text string, good boolean")
    scored, score = score_quality(docs, sample=20)
    assert all((r.p >= 0.5) == r.good and r.p != 0.5 for r in scored.select("good", score.alias("p")).distinct().collect())


def test_fingerprints_follow_shared_text(spark):
    words = _words(random.Random(3), 900)
    rows = [(" ".join(words[:600]), " ".join(words[:600])), (" ".join(words[:600]), " ".join(words[300:])), (" ".join(words[:400]), " ".join(words[500:])), (None, ""), ("a", "a")]
    a, b = anchors(F.col("a")), anchors(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").coalesce(1).select(likeness(a, b).alias("p"), fingerprint(a) == fingerprint(b)).collect()
    assert [r[1] for r in got] == [True, False, False, True, True]
    assert got[0].p == got[3].p == got[4].p == 1 and got[1].p == pytest.approx(1 / 3, abs=0.2) and got[2].p < 0.05


def test_fingerprints_show_edits_and_the_order_of_parts(spark):
    words = _words(random.Random(3), 900)
    text = " ".join(words)
    edits = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(50, 900, 50)]
    rows = [(text, e) for e in edits] + [(text, " ".join(words[450:] + words[:450])), ("tick tock " * 200, "tick tock " * 200)]
    a, b = anchors(F.col("a")), anchors(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").coalesce(1).select(likeness(a, b).alias("p"), fingerprint(a) == fingerprint(b)).collect()
    assert not any(r[1] for r in got[:-1]) and all(0.97 < r.p < 1 for r in got[: len(edits)])
    assert got[-2].p == pytest.approx(1 / 3, abs=0.05) and got[-1].p == 1


def test_secrets_are_told_from_checksums(spark):
    rng = random.Random(4)
    # Made-up values: random hexadecimal digits.
    values = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(200)]
    findings = [(f'token = "{v}', 1) for v in values[:90]] + [(f"at commit {v}", 0) for v in values[:90]] + [(None, 1)]
    model = train(spark.createDataFrame(findings, "match string, is_secret int"), trees=10)
    docs = [(i, f'some text token = "{v}" more') for i, v in enumerate(values[90:140])] + [(100 + i, f"see commit {v} here") for i, v in enumerate(values[140:])]
    found = scan_secrets(spark.createDataFrame(docs + [(500, None), (501, "")], "doc_id long, text string"), model).collect()
    assert len(found) == 110 and all((r.probability >= 0.5) == (r.doc_id < 100) for r in found)


def test_assigned_values_are_candidates_whatever_their_length(spark):
    # Made-up credentials.
    texts = {
        'password = "Tr0ub4dor&3!" # old': ["Tr0ub4dor&3!"], "pwd: hunter2, user: me": ["hunter2"], "{'api_key': 'a b\\'c'}": ["a b\\'c"],
        "Authorization: Basic dTpw\nnext": ["dTpw"], "secret:\n  x9!": ["x9!"], "no password here": [], f"token={'a1' * 12} {'b2' * 12}": ["a1" * 12, "b2" * 12],
    }
    rows = candidates(spark.createDataFrame([(t, t) for t in texts], "name string, text string")).collect()
    assert {t: [r.candidate for r in rows if r.name == t] for t in texts} == texts


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        dedup_lines(none, filter_bits=BITS), dedup_passages(none, filter_bits=BITS), near_duplicates(none, filter_bits=BITS), encode(none),
        decontaminate(none, items), scan_licenses(none), score_quality(none)[0], toxicity.score(none, toxicity.fit(none, labels))[0],
    ]
    assert [r.count() for r in results] == [0] * len(results)
