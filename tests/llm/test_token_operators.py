"""Source divergence, byte-level BPE and infilling against plain versions, on odd and ordinary texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyline.llm import byte_bpe, divergence, infilling, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: odd characters and spaces, marks in texts, nulls, repeats, and a very long text."""
    rng = random.Random(5)
    signs = ["  ", " ", "\n", "\t", " ", "'s", "'", "'re", "'ve ", "'ll", "'x", "été", "漢字", "٣", "7", "Ⅷ", "!?", "\U0001f600", "Ab", "a"]
    texts = [None, "", " ", "\n\n", "x", "it's 'they're'  we'll", "a <P> b", "<S", "<M>", "<P", "a" * 300_000, "ab " * 60_000]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]
    words = ["Banana", "banana", "bananas", "strawberry", "strawberries", "strawberryish", "fig", "Éclair", "éclair", "kiwi"]
    texts += [" ".join(rng.choices(words, weights=range(10, 0, -1), k=rng.randint(1, 40))) for _ in range(300)]
    texts += texts[:30]
    kinds = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None])) for _ in texts]
    return [(k, t, *kind, "own") for k, (t, kind) in enumerate(zip(texts, kinds, strict=True))] + [(9999, "lone", "fr", "z", "own")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    """The rows as a table with an extra column named like one that an operator adds."""
    root = str(tmp_path_factory.mktemp("tokens"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, form string").repartition(7).write.parquet(
        f"{root}/documents.parquet"
    )
    return root


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


def test_token_digests_match_the_tokenizer_library(spark, folder, rows):
    with open(_rank_file(), "rb") as f:
        ranks = byte_bpe.Vocabulary(f.read()).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for k, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        expected[k] = (len(ids), _sha(",".join(map(str, ids))), _sha(text or ""))
    got = queries.token_digests(spark, folder)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def test_some_tokens_of_a_text_decode_alone(spark):
    with open(_rank_file(), "rb") as f:
        ranks = f.read()
    text = "Eight small words, and one déjà vu."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    some = [F.slice(c, 3, 4) for c in ("ids", "offsets")]
    part = byte_bpe.encode(docs, ranks).select("doc_id", "offsets", byte_bpe.decode(*some, ranks).alias("part")).orderBy("doc_id").collect()
    begin, end = part[0].offsets[2], part[0].offsets[6]
    assert bytes(part[0].part) == text.encode()[begin:end]
    assert [bytes(r.part) for r in part[1:]] == [b"", b""]


def _infilled(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest, n = sha256(f"42:{doc_id}".encode()).hexdigest(), len(units)
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (n + 1) for x in h[:2])
    pre, mid, suf = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, _sha(text), _sha(text)
    spm = h[3] % 100 < 80
    out = f"<S>{suf}<P>{pre}<M>{mid}" if spm else f"<P>{pre}<S>{suf}<M>{mid}"
    return n, "spm" if spm else "psm", len(pre), len(mid), _sha(out), _sha(text)


@pytest.mark.parametrize("step", [1 << 20, 7])
def test_infilled_digests_match_a_plain_version(spark, folder, rows, monkeypatch, step):
    some = [r for r in rows if step > 7 or len(r[1] or "") < 500]
    monkeypatch.setattr(infilling, "_SLICE", step)
    monkeypatch.setattr(queries, "corpus_table", lambda *_: spark.read.parquet(f"{folder}/documents.parquet").where(
        "true" if step > 7 else "length(coalesce(text, '')) < 500"))
    got = queries.infilled_digests(spark, folder)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    found = {r[0]: tuple(r[1:]) for r in got.collect()}
    assert found == {k: _infilled(k, text or "") for k, text, *_ in some}
    assert {"plain", "spm", "psm"} == {r[1] for r in found.values()}


def _divergence(rows: list[tuple], min_docs: int = 10, top: int = 10) -> set[tuple]:
    counts, holders, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    for lang in {g[0] for g in counts}:
        kept = [w for w, n in holders[lang].items() if n >= min_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(count[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        q = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            p = shares(count)
            pairs = [(-sum(gap(p[w], other[w]) for w in kept), s) for s, c in groups.items() if s != source for other in [shares(c)]]
            terms = [(-gap(p[w], q[w]), w) for w in kept if count[w] and p[w] > q[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("cells", [500_000, 9])
def test_source_word_use_matches_a_plain_version(spark, folder, rows, monkeypatch, cells):
    monkeypatch.setattr(divergence, "_CELLS", cells)
    got = queries.source_word_use(spark, folder)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == _divergence(rows)


def test_empty_tables(spark, folder, monkeypatch):
    monkeypatch.setattr(queries, "corpus_table", lambda *_: spark.read.parquet(f"{folder}/documents.parquet").limit(0))
    for query in (queries.token_digests, queries.infilled_digests, queries.source_word_use):
        assert query(spark, folder).count() == 0
