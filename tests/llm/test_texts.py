import collections
import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import chains, ngram_join
from ledgerflow.llm.curve_packing import WordTokenizer, hilbert_key, pack_documents
from ledgerflow.llm.hidden_markov import score_texts
from ledgerflow.llm.html_layout import extract_text, visible_text
from ledgerflow.llm.language_crf import fit_languages, identify_languages
from ledgerflow.llm.line_dedup import remove_shared_passages, shared_passages
from ledgerflow.llm.ngram_join import similar_texts
from ledgerflow.llm.storage import stored
from ledgerflow.llm.temperature_mixing import mix_sources

from tests.llm.samples import WORDS, odd_docs, text, words


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chain_sums_equal_enumeration(monkeypatch):
    import itertools
    random = np.random.default_rng(1)
    lengths = np.array([3, 0, 6, 1])
    weights, moves, begin = random.random((10, 2)) + 0.1, random.random((2, 2)), random.random(2)
    for chunk in (512, 2):
        monkeypatch.setattr(chains, "CHUNK", chunk)
        logs, shares, moved = chains.forward_backward(weights, lengths, moves, begin)
        at, all_moves = 0, 0
        for n, found in zip(lengths, logs):
            part, total, expected, steps = weights[at:at + n], 0.0, np.zeros((n, 2)), np.zeros((2, 2))
            for path in itertools.product(range(2), repeat=int(n)):
                p = begin[path[0]] * part[0, path[0]] if n else 1.0
                for t in range(1, n):
                    p *= moves[path[t - 1], path[t]] * part[t, path[t]]
                total += p
                for t in range(n):
                    expected[t, path[t]] += p
                    if t:
                        steps[path[t - 1], path[t]] += p
            assert np.isclose(found, math.log(total))
            assert np.allclose(shares[at:at + n], expected / total)
            all_moves = all_moves + steps / total
            at += n
        assert np.allclose(moved, all_moves)


def test_languages_held_out_and_code_switched(spark):
    rows = [(i, text(lang, 30, i), lang) for i in range(60) for lang in ("en", "de") if (i % 2 == 0) == (lang == "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 5 <> 0"), "doc_id", "text", "lang")
    found = {r.id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang == lang for i, _, lang in rows)
    mixed = " ".join(WORDS["en"] + WORDS["de"] + WORDS["en"])
    odd = spark.createDataFrame([(1, mixed), (2, None), (3, ""), (4, "12 !"), (None, "und")], "doc_id long, text string")
    out = {r.id: r for r in identify_languages(odd, model).collect()}
    assert [(r.lang, r.words) for r in out[1].runs] == [("en", 12), ("de", 12), ("en", 12)]
    assert [out[i].lang for i in (2, 3, 4, None)] == ["und", "und", "und", "de"] and out[2].score == 0
    assert identify_languages(odd_docs(spark), model).count() == 11
    assert fit_languages(docs.where("false"), "doc_id", "text", "lang") is None
    assert {r.lang for r in identify_languages(odd, None).collect()} == {"und"}


def without_shared(spark, texts, least_words=20):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in remove_shared_passages(docs, least_words=least_words).orderBy("doc_id").collect()]


def test_shared_lines_between_others(spark):
    assert without_shared(spark, ["1\n2\n3\n4", "9\n2\n3\n8\n4"], 1)[1] == "9\n8"
    assert without_shared(spark, ["", "1"], 1) == ["", "1"] and without_shared(spark, ["5\n5", "5\n5"], 1) == ["5\n5", ""]


def test_passage_that_the_earlier_document_repeats_or_has_elsewhere(spark):
    p, q = text("en", 25, 5), text("de", 12, 6) + "\n\n" + text("de", 12, 7)
    assert without_shared(spark, [f"x\n{p}\ny\n{p}\nz", f"u\n{p}\nv"])[1] == "u\nv"
    assert without_shared(spark, [f"{p}\nx\n{q}", f"{q}\ny\n{p}"])[1] == "y"


def test_passage_whose_lines_have_other_first_owners(spark):
    lines = [text("en", 15, s) for s in range(4)]
    passage = "\n".join(lines)
    found = without_shared(spark, [*lines, f"a\n{passage}\nb", f"c\n{passage}\nd"])
    assert found == [*lines, f"a\n{passage}\nb", "c\nd"]


def test_shared_passages_equal_brute_force(spark):
    random = np.random.default_rng(8)
    lines = ["", "a", "b c", "d e f", "g h i j k", "l m n o p q"]
    docs = [[lines[k] for k in random.integers(0, len(lines), random.integers(1, 14))] for _ in range(300)]
    seen, want = set(), []
    for doc in docs:
        runs = {(i, j): tuple(doc[i:j]) for i in range(len(doc)) for j in range(i + 1, len(doc) + 1)
                if len(" ".join(doc[i:j]).split()) >= 12}
        gone = {k for (i, j), run in runs.items() if run in seen for k in range(i, j)}
        want.append("\n".join(line for k, line in enumerate(doc) if k not in gone))
        seen |= set(runs.values())
    assert without_shared(spark, ["\n".join(doc) for doc in docs], 12) == want


def test_white_space_at_line_ends_does_not_count(spark):
    first, second = text("en", 15, 5), text("en", 15, 6)
    assert without_shared(spark, [f"a\n{first}\n{second}\nb", f"c\r\n\t{first}\r\n\u00a0 {second} \t\r\nd"])[1] == "c\r\nd"


def test_shared_passages_go_from_the_later_document(spark):
    passage = "\n".join(text("en", 15, s) for s in (5, 6))
    docs = spark.createDataFrame([(1, f"own one\n{passage}\nmore"), (2, f"own two\n{passage}"), (3, "own one\nclean"),
                                  (4, passage)], "doc_id long, text string")
    out = {r.doc_id: r for r in remove_shared_passages(docs).collect()}
    assert out[1].text == f"own one\n{passage}\nmore" and out[2].text == "own two"
    assert out[3].text == "own one\nclean" and out[4].text == "" and out[4].removed_lines == 2
    odd = odd_docs(spark)
    found = remove_shared_passages(odd)
    assert found.columns == [*odd.columns, "removed_lines_"] and found.count() == 11
    assert remove_shared_passages(odd.where("false")).count() == 0


def test_alignment_tells_moved_passages_from_those_in_order(spark):
    p, q, r = (text("en", 25, s) for s in (5, 6, 7))
    docs = spark.createDataFrame([(1, f"{p}\n{q}\nx\n{r}"), (2, f"a\n{r}\nb\n{p}\n{q}\nc\n{r}")], "doc_id long, text string")
    found = shared_passages(docs).collect()
    assert [(b.first, b.last, b.earlier, b.at, b.in_order) for b in found[0].passages] == [
        (1, 1, 1, 3, False), (3, 4, 1, 0, True), (6, 6, 1, 3, True)] and len(found) == 1


def test_one_id_with_several_texts(spark):
    p, q = text("en", 25, 5), text("de", 25, 6)
    docs = spark.createDataFrame([(1, f"{p}\na"), (2, f"{p}\n{q}"), (2, f"{q}x\nown"), (3, q), (3, q), (4, "b"), (4, "b")],
                                 "doc_id long, text string")
    out = sorted((r.doc_id, r.text) for r in remove_shared_passages(docs).collect())
    assert out == sorted([(1, f"{p}\na"), (2, q), (2, f"{q}x\nown"), (3, ""), (3, ""), (4, "b"), (4, "b")])


def test_similar_texts_equal_brute_force(spark):
    random, rows = np.random.default_rng(3), []
    for base in range(12):
        tokens = [f"t{base}_{i}" for i in range(int(random.integers(3, 160)))]
        for copy in range(8):
            edited = [t if random.random() > 0.004 * copy else f"x{random.integers(1 << 30)}" for t in tokens]
            rows.append((len(rows), " ".join(edited)))
    rows += [(200, None), (201, ""), (202, "a b"), (203, "A  B")]
    for width, percent in ((4, 85), (5, 80)):
        sets, group = {}, {}
        for i, t in rows:
            w = words(t)
            sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
            group[i] = i
        for i in sets:
            for j in sets:
                if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
        found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), width=width, percent=percent).collect()
        assert {r.id: (r.n_shingles, r.component) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_phrases_of_many_texts_cost_no_comparison_of_each_pair(spark, monkeypatch):
    compared = []

    def counted(df, purpose):
        table = stored(df, purpose)
        if purpose == "candidates":
            compared.append(table.count())
        return table

    monkeypatch.setattr(ngram_join, "stored", counted)
    common = [" ".join(f"p{i}x{j}" for j in range(6)) for i in range(30)]
    texts = [" ".join(f"{phrase} " + " ".join(f"d{d}w{i}x{j}" for j in range(20)) for i, phrase in enumerate(common))
             for d in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[7] + " end")], "doc_id long, text string")
    assert {r.id: r.component for r in similar_texts(docs).collect()} == {i: i for i in range(300)} | {300: 7}
    assert sum(compared) < 300


def test_similar_texts_odd_rows(spark):
    found = similar_texts(odd_docs(spark)).collect()
    assert len(found) == 11 and {r.component for r in found if r.id == 4} == {1} and {r.component for r in found if r.id == 8} == {7}
    assert similar_texts(odd_docs(spark).where("false")).count() == 0


def test_mixture_keeps_all_and_limits_repeats(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "'a b c' as text", "if(id < 600, 'big', if(id < 800, 'mid', 'small')) as source")
    counts = {r.source: (r["n"], r["d"]) for r in mix_sources(docs, most_epochs=3.0).groupBy("source").agg(
        {"doc_id": "count"}).withColumnRenamed("count(doc_id)", "n").selectExpr("source", "n", "0 as d").collect()}
    copies = mix_sources(docs, most_epochs=3.0).groupBy("source", "doc_id").count().collect()
    assert len(copies) == 900 and max(r["count"] for r in copies) <= 3
    assert counts["big"][0] == 600 and 280 <= counts["small"][0] <= 300 and 200 < counts["mid"][0] < 450
    small = mix_sources(docs, budget=900, most_epochs=3.0).count()
    assert 250 <= small <= 310
    odd = odd_docs(spark)
    out = mix_sources(odd)
    assert out.columns == [*odd.columns, "epoch_", "block"] and out.select("doc_id", "source").distinct().count() == 10
    assert mix_sources(odd.where("false")).count() == 0


def test_packing_is_an_exact_round_trip(spark, tokenizer):
    docs = odd_docs(spark)
    pieces = pack_documents(docs, tokenizer, length=64, stretch_tokens=20_000).toPandas()
    plain = WordTokenizer(tokenizer).encoder
    want = collections.Counter(tuple(plain.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    ordered = pieces.sort_values(["sequence_id", "offset"])
    sizes = ordered.groupby("sequence_id")["length"].sum()
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert all(s & (s - 1) == 0 for s in sizes) and sizes.max() == 64
    stream = np.concatenate([np.frombuffer(x, "<u4") for x in ordered["ids"]])
    got = collections.Counter(tuple(d.tolist()) + (1,) for d in np.split(stream, np.flatnonzero(stream == 1) + 1)[:-1] for d in [d[:-1]])
    assert got == want
    assert pack_documents(docs.where("false"), tokenizer).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    walk = grid[np.argsort(hilbert_key(grid, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_word_tokenizer_equals_whole_text_encoding(tokenizer):
    ours = WordTokenizer(tokenizer)
    texts = ["it's Don't A1b2, x.'s naïve… ÀÉ., İstanbul ΑΣ", None, "", "a\x1cb  c!!d\n", "<|endoftext|> é", "straße ÉTÉ?"]
    for part in (texts, texts[:4], texts[5:]):
        ids, ends = ours.encode(pa.array(part))
        assert [p.tolist() for p in np.split(ids, ends)[:-1]] == [
            ours.encoder.encode(t or "", add_special_tokens=False).ids for t in part]


def test_likelihoods(spark):
    docs = spark.createDataFrame([(i, text(lang, 40, i)) for i, lang in enumerate(["en", "de"] * 40)] + [
        (100, None), (101, "New words"), (None, "the")], "doc_id long, text string")
    learn = "crc32(cast(doc_id as string)) % 5 <> 1"
    rows = docs.collect()
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in rows if r.doc_id is not None}
    counts = collections.Counter(w for r in rows if r.doc_id is not None and not held[r.doc_id] for w in [*words(r.text), None])
    below = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    found = score_texts(docs, learn).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: [*words(r.text), None] for r in rows}
    for r in found:
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - below for w in by_id[r.id]))
        assert (r.n_tokens, r.n_known) == (len(by_id[r.id]), sum(counts[w] > 0 for w in by_id[r.id]))
    mine = [r for r in found if r.id is not None and r.id < 80 and held[r.id]]
    assert sum(r.score for r in mine) > sum(r.base_score for r in mine)
    assert score_texts(odd_docs(spark), "doc_id > 0").count() == 11
    assert score_texts(odd_docs(spark), "false").count() == 11


def test_page_layout(spark):
    page = ("<!DOCTYPE html><title>x</title><style>p{}</style><h1>Head &amp; co</h1><p>One<p>two <b>bo</b>ld<br>next"
            "<ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>"
            "<div hidden>no</div><div style='display:none'>no</div><pre> k\n  l</pre>tail<script>if(a<b){}</script> end")
    assert visible_text(page) == ("Head & co\n\nOne\n\ntwo bold\nnext\n\n- a\n- b\n\n  1. x\n  2. y\n\n"
                                  "Name       Qty\napple pie  3\n\n k\n  l\n\ntail end")
    assert visible_text("a<b") == "a<b" and visible_text("") == "" and visible_text("<div>" * 5_000 + "x") == "x"
    pages = spark.createDataFrame([(1, "<p>a", 0), (1, "<p>a", 0), (None, None, 0), (2, "", 0)], "page_id long, html string, id int")
    assert extract_text(pages).where("text = 'a'").count() == 2 and extract_text(pages.where("false")).count() == 0
