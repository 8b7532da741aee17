"""Packing, benchmark copies, personal data and the whole pipeline."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendlens.llm.contamination import contaminated
from spendlens.llm.jobs import tokenizer_path
from spendlens.llm.packing import pack
from spendlens.llm.personal_data import personal_data, sanitized


def test_packing_round_trip(spark):
    texts = ["Some words, it's 12.5 Words!", None, "", "É. ΣΑΣ <|ENDOFTEXT|> <|endoftext|>", "word " * 5000, "a\tb\nc",
             " ".join(map("".join, np.random.default_rng(3).choice(list("aBÉßø×'s<|>.,!12²ªΣİ\t\u0301中😀~\x7f"), (2000, 6))))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = pack(docs, tokenizer_path(), window=64).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (own.doc_tokens == len(ids)).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.sequence_id * 64 + ordered.offset == ordered.length.cumsum() - ordered.length).all()
    assert (pieces.offset + pieces.length <= 64).all()
    assert pack(docs.limit(0), tokenizer_path()).count() == 0


def test_benchmark_copies_with_edits(spark):
    random = np.random.default_rng(4)
    words = lambda n: [f"v{i}" for i in random.integers(0, 5000, n)]
    item = words(30)
    edited = item[:9] + ["new"] + item[10:20] + item[21:]
    docs = [(1, " ".join(words(50) + item + words(5))), (2, " ".join(words(7) + edited)), (3, " ".join(words(100))),
            (4, None), (5, ""), (1, " ".join(item))]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.end_word) for r in found) == [
        (1, 7, 0, 30), (1, 7, 50, 80), (2, 7, 7, 36)]


# Made up for the test.
PERSONAL = [
    (1, "Write to ann@mail.example.org, or call +1 (555) 010-9999 now. é 300.1.1.1 10.0.0.1; 4111 1111 1111 1111 x"),
    (2, None), (3, ""), (4, "4111 1111 1111 1112 and a@b and +12"), (5, "a.b@c.de_f@g.hi " + "9" * 30000),
]


def test_personal_data_places_and_removal(spark):
    docs = spark.createDataFrame(PERSONAL, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data(docs).collect()}
    assert found == {1: [("email", "ann@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (555) 010-9999")], 2: [], 3: [], 4: [],
                     5: [("email", "a.b@c.de"), ("email", "_f@g.hi")]}
    texts = docs.select("doc_id", docs["text"].alias("whole"))
    clean = personal_data(docs).join(texts, "doc_id").filter("doc_id = 1").select(
        sanitized(F.col("whole"), F.col("spans"))).first()[0]
    assert clean == "Write to [email], or call [phone] now. é 300.1.1.1 [ip]; [card] x"


def test_terms_that_disclose_a_protected_value(spark):
    lines = [f"on day {i} Annabel wrote from ann@mail.example.org to them" for i in range(4)] + ["them to day on wrote from"] * 6
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in personal_data(docs).collect()}
    assert found[0] == ["ann@mail.example.org", "Annabel"]
    assert found[5] == []


@pytest.mark.parametrize("term", [r"D:\Exports", r"\E", r"\Q.*\E", "'quoted'", "[(x", "a|b$", "\\\\"])
def test_terms_with_signs_of_patterns(spark, term):
    # Made up for the test.
    lines = [f"from 10.0.0.1 in {term} on {i} days" for i in range(5)] + [f"on {i} days in from" for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in personal_data(docs).collect()}
    assert found[0] == ["10.0.0.1", term]
    assert found[7] == []


def test_one_text_with_very_many_addresses(spark):
    addresses = [f"u{i}@mail.example.org" for i in range(50_000)]  # made up for the test
    text = "\n".join([*addresses[:25_000], " ".join(addresses[25_000:])])
    docs = spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data(docs).collect()}
    assert found == {1: [("email", a) for a in addresses], 2: []}


def test_pipeline_drops_lines_that_two_documents_have(spark):
    shared = "A line that just two documents have"
    rows = [(1, f"{shared}\nfirst", 0), (2, f"{shared}\nsecond", 0), (3, shared, 0), (4, "own", 3)]
    found = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long"), "").collect()
    assert sorted(map(tuple, found)) == [(1, rows[0][1], 0), (2, "second", 6), (4, "own", 3)]


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        assert 0.6 * before < docs.count() <= before
    assert os.environ["TOKENIZER_DIR"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()
