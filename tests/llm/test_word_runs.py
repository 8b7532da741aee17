"""Token counts against the tokenizer library, and repeated phrases against all lags."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm import token_counts
from spendlens.llm.jobs import BYTE_TOKENIZER, tokenizer_path
from spendlens.llm.periodic_runs import find_runs, periodic_runs
from spendlens.llm.token_counts import token_count
from spendlens.llm.words import mix

# Pieces of text made up for the test: contractions, white space of several kinds, new and rare letters.
PIECES = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "a", "B", "é", "中", "1", "²", "!", "...", "\xa0",
          "\x1c", "՘", "😀", "<|endoftext|>", "\x85", "R", "aaaa", "====", "'S", " ", "　"]


def test_token_counts_equal_the_library(spark):
    random.seed(3)
    texts = ["".join(random.choices(PIECES, k=random.randrange(30))) for _ in range(3000)]
    texts += [None, "", "a" * 5000, "中文" * 3000, " " * 3000, "'" * 999, "word and 'more'\n" * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    path = tokenizer_path(BYTE_TOKENIZER)
    found = docs.select("doc_id", token_count("text", path).alias("found")).toPandas().set_index("doc_id").found
    library = Tokenizer.from_file(path)
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert found.sort_index().tolist() == expected
    assert docs.limit(0).select(token_count("text", path)).count() == 0


def test_token_counts_do_not_depend_on_blocks(monkeypatch):
    counter = token_counts.BytePairCounter(tokenizer_path(BYTE_TOKENIZER))
    texts = ["It's 12 words,  isn't it? " * 20, "x", "a  b " * 30]
    whole = counter.count(texts).tolist()
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 16)
    assert counter.count(texts).tolist() == whole


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.BytePairCounter(tokenizer_path())


def runs_by_all_lags(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(min_words, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, period, end - start) for (start, end), period in found.items())


def repetitive_words(size):
    words = []
    while len(words) < size:
        kind = random.random()
        if kind < 0.3 or not words:
            words += random.choices(range(random.choice([1, 2, 3, 50])), k=random.randint(1, 40))
        elif kind < 0.8:
            period = random.randint(1, min(len(words), random.choice([3, 20, 100])))
            for _ in range(random.randint(1, 4 * period)):
                words.append(words[-period])
        else:
            words += [0, 1] * random.randint(1, 30)
    return words[:size]


def test_runs_equal_those_of_all_lags():
    random.seed(5)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [repetitive_words(random.choice([0, 1, 5, 12, 30, 100, 300])) for _ in range(200)]
    texts += [fibonacci[-1], [0] * 400, [0, 1] * 60 + [0] + [0, 1] * 60]
    words = mix(np.array([w for text in texts for w in text], np.uint64) + np.uint64(1))
    owner, runs = find_runs(words, np.cumsum([0, *map(len, texts)]), 12)
    for i, text in enumerate(texts):
        own = runs.where(owner == i)
        found = list(zip(own.start.tolist(), own.period.tolist(), (own.end - own.start).tolist()))
        assert found == runs_by_all_lags(text, 12)


def test_collapsed_texts(spark):
    phrase = "eins zwei drei vier fünf"
    texts = [f"so\t{phrase} {phrase}\n{phrase} and", None, "", " \n ", "no no no", "la " * 50_000, f"{phrase} " * 2 + "x"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [r.found.collapsed for r in found] == [
        f"so {phrase} and", "", "", "", "no no no", "la", f"{phrase} {phrase} x"]
    assert [[tuple(run) for run in r.found.runs] for r in found] == [[(1, 15, 5)], [], [], [], [], [(0, 50_000, 1)], []]
    assert docs.limit(0).select(periodic_runs("text")).count() == 0
