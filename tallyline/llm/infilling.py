"""Fill-in-the-middle training texts, made by moving the bytes of a whole batch at once.

Two random cuts part a text into prefix, middle and suffix, which are written in
another order behind marks. A difference array holds, at the first byte of each part,
by how much its shift differs from that of the part before; the cumulative sum is the
shift of every byte, and one scatter writes the batch. Reading the bytes back from
their places restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.llm.buffers import flat, unflat

# Marks in front of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = np.array([list(m) for m in (PREFIX, SUFFIX, MIDDLE)], dtype=np.uint8)
_WIDTH = _MARKS.shape[1]
_FORMS = pa.array(["plain", "psm", "spm"])
_SLICE = 1 << 20


def _moves(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For slices of ``size`` bytes, the place of each byte plus its part's shift. Parts begin at ``starts``, in order."""
    change, shift = np.diff(shifts, prepend=0), 0
    for a in range(0, size, _SLICE):
        b = min(a + _SLICE, size)
        low, high = np.searchsorted(starts, [a, b])
        steps = np.zeros(b - a, dtype=np.int64)
        np.add.at(steps, starts[low:high] - a, change[low:high])
        steps[0] += shift
        moved = np.cumsum(steps)
        shift = moved[-1]
        moved += np.arange(a, b)
        yield slice(a, b), moved


def _marks(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, kind (row of ``_MARKS``) and text of every mark."""
    at = np.flatnonzero(data == _MARKS[0, 0])
    text = np.searchsorted(edges, at, side="right") - 1
    inside = at + _WIDTH <= edges[text + 1]
    at, text = at[inside], text[inside]
    same = (data[at[:, None] + np.arange(_WIDTH)][:, None, :] == _MARKS).all(axis=2)
    found = same.any(axis=1)
    return at[found], same[found].argmax(axis=1), text[found]


def _units(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Ends of all units: a word with the white space before it, or the white space that ends a text."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    last = edges[1:][edges[1:] > edges[:-1]] - 1
    ends = ~space
    ends[:-1] &= space[1:]
    ends[last] = True
    return np.flatnonzero(ends) + 1


def _characters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Code points in each part."""
    heads = np.append((data & 0xC0) != 0x80, False)
    return np.where(np.diff(starts, append=len(data)) > 0, np.add.reduceat(heads, starts, dtype=np.int64), 0)


def infilled(text: Column, seed: Column, rate: int = 50, suffix_first: int = 80) -> Column:
    """``text`` for fill-in-the-middle training: struct of ``output``, ``form``, ``n``, ``prefix_chars``, ``middle_chars``.

    ``seed`` is a string whose SHA-256 decides everything, so a text comes out the same on
    every run. ``rate`` per cent of the texts are changed, and ``suffix_first`` per cent of
    those have the suffix first (form ``spm``, otherwise ``psm``). Cuts lie between the ``n``
    units of a text. A text that is null (taken as empty), empty or holds a mark stays as it
    is (form ``plain``, lengths null). A null seed is an empty one.
    """

    @F.arrow_udf("output string, form string, n bigint, prefix_chars bigint, middle_chars bigint")
    def moved(texts: pa.Array, dice: pa.Array) -> pa.Array:
        data, edges = flat(texts)
        rolled = flat(dice)[0].view(">u4").reshape(-1, 4).astype(np.int64)
        ends = _units(data, edges)
        first, upto = (np.searchsorted(ends, e, side="right") for e in (edges[:-1], edges[1:]))
        n = upto - first
        cuts = np.sort(rolled[:, :2] % (n + 1)[:, None], axis=1)
        after = np.append(ends, 0)[first[:, None] + cuts - 1]
        starts = np.column_stack([edges[:-1], np.where(cuts > 0, after, edges[:-1, None])])

        form = np.where(rolled[:, 3] % 100 < suffix_first, 2, 1)
        form[(n == 0) | (rolled[:, 2] % 100 >= rate)] = 0
        form[_marks(data, edges)[2]] = 0
        changed, spm = form > 0, form == 2
        out_edges = edges + np.concatenate([[0], np.cumsum(changed * 3 * _WIDTH)])
        prefix, middle, suffix = np.diff(starts, axis=1, append=edges[1:, None]).T
        places = out_edges[:-1, None] + np.column_stack([
            np.where(spm, suffix + _WIDTH, 0), np.where(spm, 0, prefix + _WIDTH), prefix + suffix + 2 * _WIDTH
        ])  # of the three marks
        shifts = np.where(changed[:, None], places[:, [0, 2, 1]] + _WIDTH - starts, (out_edges - edges)[:-1, None])

        output = np.empty(out_edges[-1], dtype=np.uint8)
        for part, to in _moves(starts.ravel(), shifts.ravel(), len(data)):
            output[to] = data[part]
        output[places[changed][:, :, None] + np.arange(_WIDTH)] = _MARKS
        chars = _characters(data, starts.ravel()).reshape(-1, 3) if len(edges) > 1 else starts
        return pa.StructArray.from_arrays(
            [
                unflat(output, out_edges, pa.string()), _FORMS.take(pa.array(form)), pa.array(n, pa.int64()),
                *(pa.array(chars[:, k], pa.int64(), mask=~changed) for k in (0, 1)),
            ],
            names=["output", "form", "n", "prefix_chars", "middle_chars"],
        )

    dice = F.unhex(F.substring(F.sha2(F.coalesce(seed, F.lit("")).cast("binary"), 256), 1, 32))
    return moved(text.cast("binary"), dice)


def restored(output: Column, form: Column) -> Column:
    """The text from which :func:`infilled` made ``output``. Null gives an empty text."""

    @F.arrow_udf("string")
    def gathered(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        data, edges = flat(outputs)
        changed = np.isin(np.array(forms.to_pylist(), dtype=object), ["psm", "spm"])
        at, kind, text = _marks(data, edges)
        at, kind = at[changed[text]], kind[changed[text]]
        if len(at) != 3 * changed.sum():
            raise ValueError("a text of form psm or spm must hold each mark once")
        at, kind = at.reshape(-1, 3), kind.reshape(-1, 3)
        stops = np.column_stack([at[:, 1:], edges[1:][changed]])
        order = np.argsort(kind, axis=1)[:, [0, 2, 1]]  # prefix, middle, suffix
        begin = np.repeat(edges[:-1, None], 3, axis=1)
        length = np.column_stack([np.diff(edges), np.zeros((len(changed), 2), np.int64)])
        begin[changed] = np.take_along_axis(at + _WIDTH, order, axis=1)
        length[changed] = np.take_along_axis(stops - at - _WIDTH, order, axis=1)
        starts = np.cumsum(length.ravel()) - length.ravel()
        text_edges = np.append(starts[::3], length.sum())
        result = np.empty(text_edges[-1], dtype=np.uint8)
        for part, source in _moves(starts, begin.ravel() - starts, len(result)):
            result[part] = data[source]
        return unflat(result, text_edges, pa.string())

    return gathered(output.cast("binary"), form)
