"""The corpus operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import time
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerflow.llm import idstore, language, near_texts, packing, passages, personal, pieces, topk, toxicity, vectors_near, wordids
from tickerflow.llm.components import components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", " ", "a", "\n\n", "🙂 é ß", "<|endoftext|> x", "a  b   c", "x" * 5000, "It's 12,5 don't.", "a$$$ B.\nC\r\nd \n e***\n\nf", "same text", "same text"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Random prose, near copies of some of it, a shared passage, and odd texts."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(30, 90)) for _ in range(25)]
    copies = []
    for i in range(30):
        copy = list(base[i % 6])
        for _ in range(i % 5):
            copy[rng.randrange(len(copy))] = "changed"
        copies.append(copy)
    lines = [" ".join(w) for w in base + copies]
    return list(enumerate(lines + ODD_TEXTS)) + [(3, lines[3])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, i, "x") for i, t in texts], "doc_id long, text string, start long, id string")


def test_sets_filed_together_are_found_without_a_shuffled_row_for_each(spark):
    rng = random.Random(3)
    units = [(rng.randrange(-400, 400), [rng.getrandbits(64) - (1 << 63) if rng.random() < 0.7 else k - 9 for k in range(5)]) for _ in range(900)]
    units += [(7000, [1 << 62, -1]), (7000, [1 << 62, -1]), (7001, [])]
    files = {}
    for i, places in units:
        for place in places:
            files.setdefault(place, set()).add(i)
    found = passages._filed_together(spark.createDataFrame(units, "id long, files array<long>"))
    assert sorted(tuple(r) for r in found.collect()) == sorted({(min(ids), i) for ids in files.values() if len(ids) > 1 for i in ids})
    assert "hashpartitioning(file" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 110)] + [(50, 50), (None, 3), (201, 200), (200, 202), (202, 201)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 110)} | {201: 200, 202: 200}
    assert not components(spark.createDataFrame([], "a long, b long")).count()


def shingle_set(text: str | None, n: int) -> set:
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


@pytest.mark.parametrize("block", [2000, 3])
def test_near_documents_equal_brute_force(documents, texts, block, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK_SETS", block)
    groups = {i: i for i, _ in texts}
    sets = {i: shingle_set(t, 4) for i, t in texts}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b) and groups[j] > groups[i]:
                    groups[j], changed = groups[i], True
    rows = near_texts.near_documents(documents, words=4).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), groups[row.doc_id], groups[row.doc_id] == row.doc_id)


def test_blocks_of_sets_yield_all_links_between_groups():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.where(rng.random(40) < 0.1, rng.integers(1000, 2000, 40), np.arange(40))) for _ in range(60)]
    side = pa.table([pa.array(range(60), pa.int64()), pa.array([x.tolist() for x in sets], pa.list_(pa.int64()))], ["group", "shingles"])
    overlap = lambda a, b: len(np.intersect1d(a, b)) * 100 >= 80 * len(np.union1d(a, b))
    want = list(range(60))
    for i in range(60):
        for j in range(i):
            if overlap(sets[i], sets[j]) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    got = list(range(60))
    for a, b in near_texts._compared(side.slice(0, 40), side, 80).to_pandas().itertuples(index=False):
        low, high = sorted((got[a], got[b]))
        got = [low if w == high else w for w in got]
    ends = {i for i in range(40, 60) if not any(overlap(sets[i], s) for s in sets[:40])}
    assert len(set(want)) > 1 and [w for i, w in enumerate(got) if i not in ends] == [w for i, w in enumerate(want) if i not in ends]


def test_repeated_passage_is_found_and_cut(spark):
    rng = random.Random(2)
    passage = ". ".join(" ".join(words(rng, 12)) for _ in range(6)) + "."
    rows = [(i, f"{' '.join(words(rng, 30))}. {passage} {' '.join(words(rng, 30))}.") for i in range(4)] + [(9, " ".join(words(rng, 60))), (10, None), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(1, 0), (2, 0), (3, 0)}
    left = {r.doc_id: r.text for r in passages.without_spans(docs, found).collect()}
    assert left[0] == rows[0][1] and left[9] == rows[4][1] and left[10] is None and left[11] == ""
    assert all(passage not in left[i] and len(left[i]) > 100 for i in (1, 2, 3))


def test_near_copies_link_whatever_else_shares_their_phrases(spark):
    rng, rows = random.Random(6), []
    for i in range(0, 120, 3):
        first = words(rng, 30)
        second = first[:-5] + words(rng, 5)  # too far from the first
        third = words(rng, 1) + second[1:]
        rows += [(i + k, f"{' '.join(w)}.") for k, w in enumerate((first, second, third))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(i + 2, i + 1) for i in range(0, 120, 3)]


def test_own_text_between_repeats_stays(spark):
    rng = random.Random(9)
    a, b, own, short = (" ".join(words(rng, n)) + ". " for n in (25, 25, 30, 4))
    rows = [(1, a + short + b), (2, a + own + b), (3, a + short + b), (4, f"{a}\nmy own line\n{b}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text.strip() for r in passages.without_spans(docs, passages.repeated_passages(docs)).collect()}
    assert left == {1: rows[0][1].strip(), 2: own.strip(), 3: "", 4: "my own line"}


@pytest.mark.parametrize("per_line", [5, 1000])
def test_passages_in_short_lines_and_without_marks_are_found(spark, per_line):
    rng, rows = random.Random(10), []
    for i in range(0, 40, 2):
        passage = words(rng, 70)
        for k in range(2):
            text = words(rng, rng.randint(40, 60)) + passage + words(rng, rng.randint(40, 60))
            rows.append((i + k, "\n".join(" ".join(text[j : j + per_line]) for j in range(0, len(text), per_line))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(i + 1, i) for i in range(0, 40, 2)]
    for r in found:  # near copies count, so a piece may reach a word or two beyond the passage
        cut = shingle_set(rows[r.doc_id][1][r.start : r.end], 5)
        assert len(cut & shingle_set(rows[r.first_doc_id][1], 5)) >= 0.8 * len(cut)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 8))
    near = base[:20] + rng.standard_normal((20, 8)) * 0.15
    rows = [v.tolist() for v in [*base, *near, base[0], base[0]]]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    return spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>"), np.array(rows)


def test_near_vectors_equal_brute_force(vectors):
    frame, v = vectors
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.9
    got = {r.vec_id: r for r in vectors_near.near_vectors(frame).collect()}
    assert len(got) == len(v) + 5
    group = np.arange(len(v))
    for _ in v:
        group = np.array([group[row].min() for row in linked])
    for i in range(len(v)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(v), len(v) + 5))


def test_top_k_equals_brute_force(vectors):
    frame, v = vectors
    whole = np.floor(v * 64).astype(int)
    scaled = topk.scaled_integers(frame)
    got = {}
    for r in topk.exact_top_k(scaled, scaled.where("vec_id % 7 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == {i for i in range(len(v)) if i % 7 == 0}
    for i, found in got.items():
        scores = sorted((-int(whole[i] @ whole[j]), j) for j in range(len(v)) if j != i)[:5]
        assert [found[k] for k in range(1, 6)] == [(j, -s) for s, j in scores]
    assert not topk.exact_top_k(scaled.limit(0), scaled.limit(0), 5).count()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_the_library(name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    rng, own = random.Random(1), wordids.WordEncoder(os.path.join(TOKENIZERS, name))
    parts = ["a", "B", "é", "\n", "  ", " ", "\t", "'s", "12", ".", "<|endoftext|>", "İ", "Σ", "́", " ", "\x85", "中文"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 20))) for _ in range(3000)]
    ids = [np.frombuffer(i, own.dtype).tolist() for i in own.encode(texts)]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_word_encoder_holds_on_to_few_words(monkeypatch):
    monkeypatch.setattr(wordids, "REMEMBERED", 50)
    monkeypatch.setattr(wordids, "KEPT", 10, raising=False)
    own = wordids.WordEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    text = " ".join("".join(random.Random(i).choices("abcdefgh", k=8)) + "," for i in range(500))
    ids = own.encode([text])
    assert len(own.known) <= 50
    assert own.encode([text]) == ids == [own._library(text)]


def test_an_encoder_goes_when_it_is_unused(monkeypatch):
    monkeypatch.setattr(wordids, "UNUSED", 0.5)
    path = os.path.join(TOKENIZERS, "./word_bpe_49k.json")
    own = weakref.ref(wordids.encoder(path))
    assert wordids.encoder(path) is own()
    time.sleep(2)
    assert own() is None and wordids.encoder(path).encode(["a b"])[0]


def test_freed_memory_goes_back_between_slices():
    def resident() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    batch, held = pa.record_batch({"text": ["x" * 1000] * 3}), []
    for _ in wordids.slices(iter([batch]), "text", 1000):
        held.append(resident())
        work = [pa.array(range(k, k + 10_000)) for k in range(3000)]  # about 240 MB
        del work
    assert len(held) == 3 and max(held) - held[0] < 60


def test_pieces_equal_the_library(spark, documents):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    assert not pieces.library_differences(documents, path).count()
    rng = random.Random(1)
    parts = ["a", "B", "é", "\n", "  ", " ", "▁", "the", "12", ".", "<s>", "<0x41>", "中文", "🙂", "ation"]
    odd = spark.createDataFrame([(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))) for i in range(2000)], "doc_id long, text string")
    assert not pieces.library_differences(odd, path).count()
    plain = pieces.with_pieces(documents, path).join(documents.withColumnRenamed("text", "t").select("doc_id", "t"), "doc_id")
    assert not plain.where("t IS NOT NULL AND t NOT LIKE ' %' AND decoded != t").count()


def test_packed_ids_are_whole_and_in_place(documents, texts):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rows = packing.packed(documents, path, size=64).collect()
    own, sequences, seen = wordids.encoder(path), {}, {}
    ids = {i: np.frombuffer(b, own.dtype).tolist() + [1] for (i, _), b in zip(texts, own.encode([t or "" for _, t in texts]))}
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and np.frombuffer(r.ids, "<u4").tolist() == piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        seen.setdefault(r.doc_id, []).append(r.length)
    assert all(sum(n) == len(ids[i]) * (2 if i == 3 else 1) for i, n in seen.items()) and len(seen) == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_packed_documents_have_the_checksums_of_their_ids(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    own = wordids.encoder(path)
    for r in packing.packed_documents(spark, str(tmp_path)).join(documents.select("doc_id", "text").distinct(), "doc_id").collect():
        ids = np.append(np.frombuffer(own.encode([r.text or ""])[0], own.dtype), 1).astype("<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])


def test_best_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(60):
        ends = sorted(rng.sample(range(1, 40), 9))
        total, docs = ends[-1], np.array([e for i, e in enumerate(ends) if i % 3 == 2])
        price = lambda a, b: packing.SEQUENCE + (0 if b in docs else packing.SENTENCE_CUT) + (0 if (b - a) & (b - a - 1) == 0 and b - a < 24 else 24 - (b - a))
        best = {0: 0}
        for b in ends:
            best[b] = min(best[a] + price(a, b) for a in best if b - a <= 24) if any(b - a <= 24 for a in best) else 10**9
        cuts = packing.best_cuts(total, docs, np.array(ends), 24).tolist()
        if max(np.diff([0, *ends])) <= 24:
            assert sum(price(a, b) for a, b in zip(cuts, cuts[1:])) == best[total]


def test_store_finds_documents_by_key(documents, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    store = idstore.write_tokens(documents, path)
    records = store.records()
    store.build_index(records)
    own = wordids.encoder(path)
    for i in (0, 7, 55, 60):
        ids = np.frombuffer(own.encode([dict(texts)[i] or ""])[0], own.dtype).tolist() + [1]
        assert store.ids_of(i).tolist() == ids
    assert store.ids_of(10**6) is None
    assert records.count() == len(texts)
    assert store.locate(documents.select("doc_id")).count() == len({i for i, _ in texts})


def test_personal_data_of_known_kinds_and_behind_known_words(spark):
    # Invented contacts and numbers.
    rows = [(i, f"reach agent at m{i}x@mail.example.com now") for i in range(12)]
    rows += [(20, "reach agent at QX77KD9021ZZ now"), (21, "🙂 1.2.3.4 300.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (555) 555-1234"), (22, None), (23, "")]
    found = personal.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.s for r in found.select("doc_id", personal.listed(F.concat("base", "added")).alias("s")).collect()}
    assert got[3] == "email:15:35" and got[20] == "identifier:15:27" and got[22] == got[23] == ""
    assert got[21] == "ip:2:9,card:21:40,phone:60:77"


def test_discovered_identifiers_lead_to_further_ones(spark):
    # Invented contacts and numbers.
    rows = [(i, f"reach agent at m{i}x@mail.example.com now") for i in range(20)]
    rows += [(100 + i, f"reach agent at QX77KD90{i}ZZ now") for i in range(6)]
    rows += [(200 + i, f"the member number QX77KD90{i}ZZ applies") for i in range(6)]
    rows += [(300, "the member number HH31LM5520 applies"), (301, "HH31LM5520"), (302, "some other PLAIN12345 word")]
    found = personal.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.s for r in found.select("doc_id", personal.listed("added").alias("s")).collect()}
    assert got[100] == "identifier:15:26" and got[200] == "identifier:18:29"
    assert (got[300], got[301], got[302]) == ("identifier:18:28", "identifier:0:10", "")


def test_corpus_steps_decide_for_rows_without_an_id_of_their_own(spark):
    # Invented addresses.
    line = "please write to {} about the seven green boats in the old harbour"
    rows = [(None, line.format("ann@mail.example.com")), (None, "nothing to hide here"), (7, "🙂 x@mail.example.com"), (7, "other words, same number"), (8, "twice"), (8, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = corpus_pipeline.mask_personal_data(spark, docs, "")
    want = [(None, line.format("[email]")), rows[1], (7, "🙂 [email]"), *rows[3:]]
    assert sorted(map(str, map(tuple, hidden.collect()))) == sorted(map(str, want))
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, rows[:5]))


def test_language_spans_and_held_out_accuracy(spark):
    rng = random.Random(7)
    stems = {"aa": ["lomi", "rato", "sena", "vilu"], "bb": ["kjrt", "stvk", "brnd", "ghkl"]}
    text = lambda lang, n: " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang]) for _ in range(n))
    model = language.learn_languages(spark.createDataFrame([(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 30)], "doc_id long, text string, lang string"))
    a, b = text("aa", 20), text("bb", 10)
    rows = language.with_languages(spark.createDataFrame([(1, f"{a} {b}"), (2, b), (3, None), (4, "12 !")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und"]
    assert [(s.start, s.end, s.lang) for s in rows[0].spans] == [(0, len(a), "aa"), (len(a) + 1, len(a) + 1 + len(b), "bb")]


def test_toxic_marginals_equal_all_tag_sequences():
    rng = np.random.default_rng(4)
    tagger = toxicity.ToxicTagger(np.empty(0, np.int64), np.empty(0))
    tagger.weights = np.array([0.7, -0.4, 0.3, 1.1])
    sizes = [4, 1, 0, 6]
    text = np.repeat(np.arange(4), sizes)
    evidence = rng.normal(size=(len(text), 3))
    logit, together, some = tagger.marginals(evidence, text, 4)
    for i, n in enumerate(sizes):
        own = np.flatnonzero(text == i)
        tags = np.array(list(itertools.product([0, 1], repeat=n))).reshape(2**n, n)
        same = tags[:, 1:] == tags[:, :-1]
        chance = np.exp(tags @ (evidence[own] @ tagger.weights[:3]) + 1.1 * same.sum(axis=1))
        chance /= chance.sum()
        assert np.allclose(1 / (1 + np.exp(-logit[own])), chance @ tags)
        assert np.allclose(together[own][1:], chance @ same)
        assert np.isclose(np.exp(-some[i]), chance[0])


def test_a_rare_language_is_learned(spark):
    rows = [(i, "the cat sat on the mat", "en") for i in range(3000)] + [(9000 + i, "le chat dort sous la table", "fr") for i in range(3)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=100)
    assert model.languages == ["en", "fr"]
    got = language.with_languages(spark.createDataFrame([(1, "la table"), (2, "the mat")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in got] == ["fr", "en"]


def test_toxic_words_are_learned_from_document_labels(spark):
    rng = random.Random(8)
    line = lambda bad: " ".join(words(rng, 25) + ["grumbol"] * bad + words(rng, 25))
    rows = [(i, line(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.learn_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    new = [(1, line(True)), (2, line(False)), (3, None), (4, "")]
    got = toxicity.with_toxicity(spark.createDataFrame(new, "doc_id long, text string"), tagger).collect()
    assert [r.score >= 0.7 for r in got] == [True, False, False, False]
    assert [new[0][1][s.start : s.end] for s in got[0].spans] == ["grumbol"]
