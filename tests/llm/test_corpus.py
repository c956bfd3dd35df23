"""The corpus operators against brute force, round trips and made-up odd rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    bpe, chat_format, exact_dedup, html_extraction, jaccard_join, packing, ppm_scoring, quality, url_filter,
    vector_search, work)
from ledgerline.llm.words import LOWER


WORDS = "the quick brown fox jumps over a lazy dog while nine clever owls watch from old trees".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, blanks, copies, near copies, control strings and a long text."""
    base = sentence(1, 120)
    texts = [None, "", "  ", base, base, base + " more", base.upper(), "one", "one", "a b c d", "a b c d e",
             "é ü  <|endoftext|> it's\n\nx", sentence(2, 9000), sentence(2, 9000) + "!", "x" * 70, "x" * 70 + "y"]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, size int")


def test_exact_copies_share_the_largest_id(docs):
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r for r in exact_dedup.copy_groups(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows.items():
        same = [j for j, other in rows.items() if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_rows_are_kept_or_dropped_by_themselves(spark):
    base, other = sentence(1, 120), sentence(7, 120)
    junk = " ".join(f"{w.upper()}!!" for w in sentence(3, 60).split())
    clean = [(100 + i, sentence(100 + i, 60).capitalize() + ".") for i in range(100)]
    spoilt = [(300 + i, " ".join(f"{w.upper()}!!" for w in sentence(i, 60).split())) for i in range(20)]

    def table(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    def left(df):
        return sorted(map(tuple, df.collect()), key=str)

    repeated = [(1, base), (1, base), (1, other), (2, base), (2, base), (None, base), (None, "x"), (None, "x")]
    want = sorted([(1, other), (2, base), (None, "x")], key=str)
    assert left(exact_dedup.drop_copies(table(repeated))) == want
    near = [(5, base + " more"), (5, base + " more"), (4, base), (4, other), (None, base), (None, other), (None, "x"), (None, "x")]
    assert left(jaccard_join.drop_near_duplicates(table(near))) == sorted([(4, base), (4, other), (None, "x")], key=str)
    mixed = [(1, clean[0][1]), (1, junk), (None, junk), (None, clean[1][1])]
    assert left(quality.keep_good(table(clean + spoilt + mixed))) == sorted([*clean, mixed[0], mixed[3]], key=str)


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").encode().translate(LOWER).split()
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_comparing_a_few_texts_shuffles_no_others(spark, docs):
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("body"))
    clusters = spark.createDataFrame([(1, 1), (2, 1)], "id long, cluster long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jaccard_join.cluster_links(texts, clusters, 5, 80)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin [id" not in plan and "ShuffledHashJoin [id" not in plan


def test_a_task_ends_by_returning_freed_memory(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    pool = Pool()
    monkeypatch.setattr(work.pa, "default_memory_pool", lambda: pool)
    monkeypatch.setattr(work.pa, "system_memory_pool", lambda: pool)
    batches = work.returning_memory(lambda rows: (2 * r for r in rows))([1, 2])
    assert next(batches) == 2 and pool.released == 0
    assert list(batches) == [4] and pool.released == 2


def test_a_task_ends_by_trimming_the_heap(monkeypatch):
    class Libc:
        trimmed = []
        malloc_trim = trimmed.append

    monkeypatch.setattr(work.ctypes, "CDLL", lambda name: Libc)
    assert list(work.returning_memory(iter)([1, 2])) == [1, 2]
    assert Libc.trimmed == [0]


@pytest.mark.parametrize("stage, operator, most", [
    ("quality_stage", "keep_good", 5), ("near_stage", "drop_near_duplicates", 5), ("packing_stage", "pack_documents", 1.25)])
def test_pipeline_stages_send_texts_in_small_batches(spark, monkeypatch, stage, operator, most):
    import corpus_pipeline

    def sizes(docs, **options):
        def run(batches):
            yield from (pa.RecordBatch.from_pydict({"size": [batch.nbytes]}) for batch in batches)
        return [r.size for r in docs.mapInArrow(run, "size long").collect()]

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    monkeypatch.setattr(corpus_pipeline, operator, sizes)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 500).alias("text"))
    found = getattr(corpus_pipeline, stage)(spark, texts, "")
    assert sum(found) >= 4000 * 2500 and max(found) <= most * 2**20
    assert spark.conf.get(limit) == before


def test_encoding_and_decoding_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encode_texts(docs, path).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_once(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = packing.pack_documents(docs, with_ids=True).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = b"".join(bytes(r.ids) for r in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in pieces[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


def test_words_are_tokenized_once_whatever_follows_them():
    from ledgerline.llm.chunk_tokens import ChunkTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, tokenizer = Tokenizer.from_file(path), ChunkTokenizer(path)
    # Made up for the test: every mix of words, marks, contractions, white space and a control string.
    bits = ["word", "Ünï", " ", "  ", "\n", "\u00a0", "\u3000", "'", "'s", "\u201d", ".", "42", "\x1c", "<|endoftext|>", "\u00e0"]
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(bits, n)) for n in random.integers(0, 12, 5000)] + [None]
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    tokenizer.known.clear()
    tokenizer.encode(pa.array([" owl, owl. owl; owl! owl? owl: owl"]))
    assert sum("owl" in part for part in tokenizer.known) == 1


def test_packed_sequences_can_be_read_from_the_result(spark, docs):
    from corpus_pipeline import packing_stage

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    (piece,) = packing_stage(spark, docs.where("doc_id = 9"), "").collect()
    assert library.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist()) == "a b c d"


def test_a_packing_plan_respects_every_capacity():
    counts = {700: 3, 300: 5, 100: 40, 24: 9}
    fillings = packing.plan(counts, documents=4, attention=600_000, weights=(1.0, 0.2, 0.5))
    used = {n: sum(f.get(n, 0) * times for f, times in fillings) for n in counts}
    assert used == counts
    for filling, _ in fillings:
        assert sum(n * k for n, k in filling.items()) <= 1024
        assert sum(filling.values()) <= 4 and sum(n * n * k for n, k in filling.items()) <= 600_000


def test_model_scores_beat_nothing_known_and_count_tokens(docs):
    got = {r.doc_id: r for r in ppm_scoring.score_documents(docs, F.col("doc_id") == 13).collect()}
    assert got[0].n_tokens == 1 and got[3].n_tokens == 121 and got[13].held_out
    assert got[13].bits_per_byte < 3 and all(r.score < 0 for r in got.values())


def test_rare_contexts_count_in_a_large_corpus(spark):
    random = np.random.default_rng(11)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    words = ["".join(random.choice(letters, 6)) for _ in range(3000)]
    rare = " ".join("".join(random.choice(letters, 9)) for _ in range(40))  # made up for the test
    rows = [(i, " ".join(random.choice(words, 3000))) for i in range(300)] + [(1000, rare), (1001, rare), (1002, rare)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in ppm_scoring.score_documents(df, F.col("doc_id") == 1002).collect()}
    assert got[1002].bits_per_byte < 1


def test_scores_do_not_depend_on_which_codes_are_joined(docs, monkeypatch):
    from ledgerline.llm import byte_model

    def scores():
        return {r.doc_id: r.score for r in ppm_scoring.score_documents(docs, F.col("doc_id") % 3 == 0).collect()}

    looked_up = scores()
    monkeypatch.setattr(byte_model, "COMMON_CODES", 50)
    assert scores() == pytest.approx(looked_up)


def test_byte_probabilities_sum_to_one(docs, spark):
    from ledgerline.llm.byte_model import code_logs, count_codes
    from ledgerline.llm.work import Workspace

    texts = docs.select(F.col("text").cast("binary"), F.lit(0).alias("kind"))
    codes = [[int.from_bytes(context + bytes([b]), "big") for b in range(256)]
             for context in (b"the qu", b"zzzzzz", b"\n\n\n\n\n\n")]
    asked = spark.createDataFrame([(c, 1, 0) for some in codes for c in some], "code long, uses long, known_0 long")
    counted = Workspace(spark, "test").save(count_codes(texts, ppm_scoring._bodies).unionByName(asked), "codes")
    logs = {r["code"]: r["log"] for r in code_logs(counted).collect()}
    for some in codes:
        assert abs(sum(10 ** logs[c] for c in some) - 1) < 1e-3


def test_chat_layouts_reach_the_same_turns(spark):
    made_up = "<|im_end|><\\|im_start|>\n<<|"
    records = [
        {"messages": [{"role": "user", "content": made_up}, {"role": "assistant", "content": "b"}]},
        {"conversations": [{"from": "human", "value": made_up}, {"from": "gpt", "value": "b"}]},
        {"prompt": made_up, "completion": "b"}, {"instruction": made_up, "output": "b"}, {"other": 1}]
    import json
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, None), (6, "[")],
                               "id long, record string")
    got = {r.id: r for r in chat_format.format_records(df, "id", "record").collect()}
    for i in range(4):
        assert chat_format.read_turns(got[i].formatted) == [("user", made_up), ("assistant", "b")]
        (span,) = got[i].loss_spans
        assert got[i].formatted[span.start:span.end] == "b"
    assert [got[i].layout for i in (4, 5, 6)] == [None] * 3


def test_further_fields_leave_the_chat_layout_as_it_is(spark):
    import json
    turns = [{"role": "user", "content": "a", "weight": 1}, {"role": "assistant", "content": "b"}]  # made up
    records = [{"messages": turns, "source": "x", "prompt": "a"}, {"id": 7, "prompt": "a", "completion": "b"},
               {"id": 7, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
               {"messages": [*turns, "c"]}, {"messages": [*turns, {"role": "user", "content": [{"type": "x"}]}]}]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id long, record string")
    got = {r.id: r for r in chat_format.format_records(df, "id", "record").collect()}
    assert [got[i].layout for i in range(5)] == ["messages", "prompt_completion", "conversations", None, None]
    assert all(chat_format.read_turns(got[i].formatted) == [("user", "a"), ("assistant", "b")] for i in range(3))


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(1, "http://a.Example.org/en/12?x"), (2, "https://example.org/en/2"), (3, None),
                                   (4, "notexample.org/"), (5, "http://org"), (6, "http://spam.example.net/en")],
                                  "page_id long, url string")
    rules = (("org/", "allow"), ("example.org/en/1", "block"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.org", "/en/12", rules[1][0], "block")
    assert (got[2].rule, got[2].verdict) == ("org/", "allow")
    assert got[3].host == got[4].host == "" and got[5].rule is None
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_the_whole_url_is_judged(spark):
    urls = [f"https://{host}{i}.example/p?{query}" for i in range(100)  # made up for the test
            for host, query in (("site", "page=next"), ("casino", "bonus=free"))]
    urls += ["https://new.example/p?page=next", "https://new.example/p?bonus=free", "new.example?page=next",
             "new.example?bonus=free"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r.ratio for r in url_filter.judge_urls(pages, ()).collect()}
    assert got[urls[-4]] > got[urls[-3]] and got[urls[-2]] > got[urls[-1]]


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 8)).round(2)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=5).collect()
    for q in range(0, 300, 20):
        scores = (vectors @ vectors[q]).round(9)
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want


@pytest.mark.parametrize("n", [3000, 6000, 12000])
def test_neighbours_of_unclustered_vectors_are_found(spark, n):
    vectors = np.random.default_rng(5).normal(size=(n, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    step = n // 100
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest_neighbours(df, F.col("vec_id") % step == 0).collect()}
    want = {(q, int(i)) for q in range(0, n, step)
            for i in [i for i in np.argsort(-(vectors @ vectors[q]))[:21] if i != q][:20]}
    assert len(found & want) >= 0.95 * len(want)


def test_labellers_reject_junk(spark):
    good = [(i, sentence(i, 60).capitalize() + ".") for i in range(200)]
    junk = [(200 + i, " ".join(f"{w.upper()}!!" for w in sentence(i, 60).split())) for i in range(20)]
    junk += [(220 + i, " | ".join(sentence(i, 60).split())) for i in range(20)]
    df = spark.createDataFrame(good + junk + [(500, None)], "doc_id long, text string")
    kept = {r.doc_id for r in quality.score_documents(df).where("kept").collect()}
    assert kept == {*range(200), 500}


def test_main_text_of_a_stored_page_and_of_an_unseen_layout(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet")).select("page_id", "html")
    made_up = ("<html><body><header><a href='/'>Home</a></header><main><h1>Title</h1><p>First &amp;  best,<br>with words."
               "<p>Second.</main><div class='sidebar'><p>More to read</p></div><footer>(c)</footer></body></html>")
    extra = spark.createDataFrame([(-1, made_up), (-2, None)], pages.schema)
    got = {r.page_id: r.text for r in html_extraction.extract_text(pages.unionByName(extra)).collect()}
    assert got[-1] == "Title\nFirst & best, with words.\nSecond." and got[-2] == ""
