"""Benchmark decontamination that also sees re-parameterised questions.

Texts are compared as templates: numbers, names and units are replaced by typed
placeholders, so a question asked with other figures or people keeps its template.
The hashes of all template windows of the documents are joined to those of the
benchmark. Of each item only its rarest windows take part, just so many that a
document with enough of the item must have one of them. For the pairs that meet, the
texts are compared: an item is reported where the document has enough of its windows
and the slots behind the placeholders are filled consistently.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyline.llm.storage import stored

# Units of measure, as written after a number.
UNITS = frozenset(
    "mm cm m km inch inches ft foot feet yard yards mile miles mg g kg gram grams ton tons lb lbs oz ml l liter liters"
    " litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months"
    " year years cent cents dollar dollars euro euros pound pounds usd eur percent degrees mph kmh".split()
)
# Words that open sentences without being names. Words that are also given names, such as Will and May, are left out.
OPENERS = frozenset(
    "the an this that these those there here it its he she we you they his her our your their my one some any all both each"
    " every many most few several other another no not yes if when while after before since until once because although"
    " though as at by for from in on of to with without during between among and or but so then thus therefore however"
    " also first second third next last finally now today who whom whose what which where why how is are was were do does"
    " did has have had can could would should shall must let suppose assume given consider find calculate compute determine"
    " solve show prove explain describe write name choose select complete answer use estimate"
    " der die das ein eine einer er sie es wir ihr ich und oder aber wenn als nach vor bei mit von zu im in am an auf aus"
    " wie was wer wo wann warum welche welcher welches wieviel ist sind hat haben berechne bestimme finde"
    " le la les un une des il elle ils elles nous vous je on ce cette ces et ou mais si quand avec dans pour sur par combien"
    " comment quel quelle quels quelles que qui est calculez calculer trouvez"
    " el los las una unos unas ella ellos y o pero cuando con en por para de del al cuánto cuánta cuántos cuántas qué cómo"
    " cuál quién dónde es son calcula halla".split()
)
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¿¡«»“”„’‘…–—€£"
_DIGIT, _STOP = re.compile(r"\d"), re.compile(r"[.!?:]")
_ENDS, _CAPITAL, _OPENER = 1, 2, 4  # flags in the three lowest bits of a word's code
_FLAGS = 7
_PLACEHOLDERS = {k: xxh3_64_intdigest(f"<{k}>") & ~_FLAGS for k in ("number", "name", "unit")}
_SLOTS = np.array(sorted(_PLACEHOLDERS.values()), dtype=np.uint64)
_VOCABULARY_SIZE = 300_000
_TEXTS = 500


class _Codes(dict):
    """Code of each word as written; forgets all words when it grows too large."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _VOCABULARY_SIZE:
            self.clear()
        bare = word if word.isalpha() else word.strip(_MARKS)
        lower = bare.lower()
        if not bare:
            code = 0
        elif not bare.isalpha() and _DIGIT.search(bare):
            code = _PLACEHOLDERS["number"]
        elif lower in UNITS:
            code = _PLACEHOLDERS["unit"]
        else:
            code = xxh3_64_intdigest(lower) & ~_FLAGS
            if lower != bare and bare[0] != lower[0] and not bare.isupper():
                code |= _CAPITAL | (_OPENER if lower in OPENERS else 0)
        if bare is not word and _STOP.search(word, len(word) - 4):
            code |= _ENDS
        self[word] = code
        return code


_CODES = _Codes()


def template(text: str, names: bool = True) -> tuple[np.ndarray, list[str]]:
    """Codes of a text's template and the words behind them.

    A capitalised word is a name, unless it opens a sentence and is one of ``OPENERS``. Nothing else around a word
    counts, so a question has the same template by itself and within a document. Marks without letters or digits are
    left out. Without ``names``, names are words like others.
    """
    words = text.split()
    codes = np.fromiter(map(_CODES.__getitem__, words), dtype=np.uint64, count=len(words))
    opens = np.concatenate([[True], (codes[:-1] & np.uint64(_ENDS)).astype(bool)]) if len(codes) else np.zeros(0, bool)
    named = (codes & np.uint64(_CAPITAL)).astype(bool) & ~(opens & (codes & np.uint64(_OPENER)).astype(bool))
    plain = np.where(named & names, np.uint64(_PLACEHOLDERS["name"]), codes & ~np.uint64(_FLAGS))
    keep = np.flatnonzero(plain)
    return plain[keep], words if len(keep) == len(words) else [words[k] for k in keep.tolist()]


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` codes."""
    n = max(0, len(codes) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = (total ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


@lru_cache(maxsize=64)
def _prepared(text: str, names: bool) -> tuple[np.ndarray, list[str]]:
    return template(text, names)


def match(text: str, item: str, size: int, share: float) -> tuple[int, int] | None:
    """Windows of ``item`` that ``text`` has with consistent slots, and all windows; None if these are too few.

    An item of fewer words than a window is one window and must stand in the text word for word.
    """
    codes, words = _prepared(text, True)
    best = None
    for names in (True, False):  # as words, for copies all in capitals or small letters
        own, own_words = _prepared(item, names)
        width = min(size, len(own))
        found = _consistent(own, own_words, codes, words, width, len(own) < size) if width else 0
        if found and found >= share * (len(own) - width + 1):
            best = max(best or (0, 0), (found, len(own) - width + 1))
    return best


def _consistent(
    own: np.ndarray, own_words: list[str], codes: np.ndarray, words: list[str], width: int, literal: bool
) -> int:
    """Windows of an item's template in a text whose slots agree: one value of the item is one value in the text."""
    mine, theirs = windows(own, width), windows(codes, width)
    at: dict[int, list[int]] = {}
    for p in np.flatnonzero(np.isin(theirs, mine)).tolist():
        at.setdefault(int(theirs[p]), []).append(p)
    pairs = [(p - k, k) for k, h in enumerate(mine.tolist()) for p in at.get(h, ())]
    votes = Counter(shift for shift, _ in pairs)
    slots = np.isin(own, _SLOTS)
    filled: dict[str, str] = {}
    good: set[int] = set()
    for shift, k in sorted(pairs, key=lambda x: (-votes[x[0]], x)):
        new = {own_words[j].strip(_MARKS): words[j + shift].strip(_MARKS) for j in range(k, k + width) if slots[j]}
        if literal and any(a.lower() != b.lower() for a, b in new.items()):
            continue
        if k not in good and all(filled.get(a, b) == b for a, b in new.items()):
            filled |= new
            good.add(k)
    return len(good)


def window_hashes(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """``texts`` (two numbers and ``text``) with the distinct ``hash`` of every template window of ``sizes`` words instead of the text."""
    one, two = texts.columns[:2]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), _TEXTS):  # the hashes take more room than the texts
                part = batch.slice(a, _TEXTS)
                codes = (template(t.as_py() or "")[0] for t in part["text"])
                found = [np.unique(np.concatenate([windows(c, n) for n in sizes])) for c in codes]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                hashes = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part[one], part[two], hashes], names=[one, two, "hashes"])

    lists = texts.mapInArrow(hashed, f"{one} bigint, {two} bigint, hashes array<bigint>")
    return lists.select(one, two, F.explode("hashes").alias("hash"))


def rare_windows(items: DataFrame, size: int, share: float) -> DataFrame:
    """Windows (``width``, ``hash``) of every item (``item_id``, ``item``), of which a text that holds it has at least one."""

    @F.pandas_udf("array<struct<names: boolean, width: int, at: int, hash: bigint>>")
    def listed(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            rows = []
            for names in (True, False):
                codes, _ = template(text, names)
                width = min(size, len(codes))
                found = windows(codes, width).view(np.int64).tolist() if width else []
                rows += [{"names": names, "width": width, "at": k, "hash": h} for k, h in enumerate(found)]
            out.append(rows)
        return pd.Series(out, dtype=object)

    every = stored(items.select("item_id", "item", F.inline(listed("item"))), "benchmark-windows")
    counts = every.groupBy("width", "hash").agg(F.count("*").alias("times"))
    own = Window.partitionBy("item_id", "item", "names")
    least = F.count("*").over(own) - F.ceil(F.count("*").over(own) * share) + 1
    ranked = every.join(counts, ["width", "hash"]).withColumns(
        {"needed": least, "place": F.row_number().over(own.orderBy("times", "hash", "at"))}
    )
    return ranked.where("place <= needed").select("item_id", "item", "width", "hash").distinct()


def _leaks(docs: DataFrame, benchmark: DataFrame, size: int, share: float) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a key of their text (``__text1``, ``__text2``), and the matches of each key."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").alias("item")).distinct()
    rare = stored(rare_windows(items, size, share), "benchmark-index")
    sizes = sorted(r.width for r in rare.select("width").distinct().collect()) or [size]  # at most ``size`` numbers

    @F.pandas_udf("struct<found: bigint, windows: bigint>")
    def compared(texts: pd.Series, own: pd.Series) -> pd.DataFrame:
        found = [match(t, i, size, share) or (None, None) for t, i in zip(texts, own, strict=True)]
        return pd.DataFrame(found, columns=["found", "windows"], dtype="Int64")

    key = ["__text1", "__text2"]
    keyed = docs.withColumns({k: F.xxhash64(F.lit(n), "text") for n, k in enumerate(key)})
    probes = window_hashes(keyed.where("text is not null").select(*key, "text"), sizes)
    met = stored(probes.join(rare, "hash").select(*key, "item_id", "item").distinct(), "benchmark-pairs")
    texts = keyed.join(met.select(*key).distinct(), key, "left_semi").select(*key, "text").dropDuplicates(key)
    pairs = texts.join(met, key).select(*key, "item_id", compared("text", "item").alias("m"))
    return keyed, stored(pairs.select(*key, "item_id", "m.*").where("found is not null"), "benchmark-leaks")


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """One row (``doc_id``, ``item_id``, ``found``, ``windows``) for each benchmark item that a document holds.

    An item is held when at least ``share`` of its windows of ``words`` words are. Items of fewer words
    must occur word for word. Null texts hold nothing; items that are null or without words, or lack an id, match nothing.
    """
    keyed, leaks = _leaks(docs.select("doc_id", "text"), benchmark, words, share)
    return keyed.join(leaks, ["__text1", "__text2"]).select("doc_id", "item_id", "found", "windows")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    keyed, leaks = _leaks(docs, benchmark, words, share)
    return keyed.join(leaks, ["__text1", "__text2"], "left_anti").select(*docs.columns)
