"""Find and cut passages that an earlier document holds too, by a distributed suffix sort.

A passage is any string of ``PASSAGE`` bytes. Sorting every suffix of a corpus is
not needed to find the repeated ones: each passage holds an *anchor*, the place
where the hash of ``ANCHOR`` bytes is smallest, and it is the same place in every
copy. So the work is done in three shuffles:

1. Each chunk of documents sends every hash of its anchors once; an anchor that
   occurs in one document only cannot be part of a repeat.
2. The suffixes that begin at the other anchors, with what precedes them, are
   sorted within each chunk, front-coded (each as the length of the
   prefix it shares with the one before it, and the rest) and sent to ranges.
   Of equal ones only those with the chunk's smallest key go there: all others
   repeat them, which the chunk knows by itself.
   There a loser tree merges the sorted runs. It knows the shared prefix of every
   pair it looks at and compares only what follows.
3. The lengths of the shared prefixes show which passages around an anchor occur
   in a document with a smaller key; these go back to their documents.

Texts are shuffled once, by chunk, and are never gathered by content. A passage or
text that very many documents hold comes to a range once for each chunk. The steps
refer to places in a chunk. Spark may deliver its rows in another order each time,
so they are numbered and written first, and every step sorts them by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from arenaflow.llm.text_arrays import gram_hashes, text_slices
from arenaflow.session import scratch_path

PASSAGE = 50
ANCHOR = 20
BEFORE = PASSAGE - ANCHOR
"""An anchor stands at most so many bytes after the start of its passage."""
WIDTH = PASSAGE + BEFORE
CHUNK_BYTES = 1 << 22
RANGE_BYTES = 8 << 20
"""There is a range of suffixes for about every so many bytes of text."""
PASSAGES_PER_RANGE = 50
"""The ranges are cut as estimated from about so many passages for each."""

_BUCKET_BITS = np.uint64(20)
_CODE_BITS = np.uint64(64) - _BUCKET_BITS
_LAST = np.iinfo(np.int64).max


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every window of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:span - width], values[width - span:]) if span < width else values


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors, their texts and their hashes, for texts of a passage or more."""
    hashes = gram_hashes(data, ANCHOR)
    width = BEFORE + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = np.pad(_sliding(np.minimum, hashes, width), width - 1)
    places = np.flatnonzero(hashes == _sliding(np.maximum, least, width))
    text = np.searchsorted(bounds, places, "right") - 1
    inside = (places + ANCHOR <= bounds[text + 1]) & (np.diff(bounds)[text] >= PASSAGE)
    return places[inside], text[inside], hashes[places[inside]]


def anchor_codes_by_bucket(text: np.ndarray, hashes: np.ndarray, n_buckets: int
                           ) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and code of each distinct anchor hash, sorted.

    The low bits of a hash choose its bucket, the others are its code. The code's
    lowest bit is added: it says whether several texts hold the anchor.
    """
    bucket = (hashes & ((np.uint64(1) << _BUCKET_BITS) - np.uint64(1))) % np.uint64(n_buckets)
    both = bucket << _CODE_BITS | hashes >> _BUCKET_BITS
    order = np.argsort(both, kind="stable")
    both, text = both[order], text[order]
    new = np.ones(len(both) + 1, bool)
    new[1:-1] = both[1:] != both[:-1]
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    code = both[first] & ((np.uint64(1) << _CODE_BITS) - np.uint64(1))
    return ((both[first] >> _CODE_BITS).astype(np.int64),
            code << np.uint64(1) | (text[first] != text[last]).astype(np.uint64))


def _steps(codes: np.ndarray) -> bytes:
    """Sorted codes as their differences, which are small."""
    return _binary(np.diff(codes, prepend=np.uint64(0)))


def _from_steps(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(steps, dtype=np.uint64) for steps in _arrays(column, np.uint64)]


def _whole(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    for data, bounds in text_slices(column, 1 << 62):
        return data, bounds
    return np.zeros(0, np.uint8), np.zeros(1, np.int64)


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers that each value of a binary column, made by ``_binary``, holds."""
    size = np.dtype(kind).itemsize
    return [np.frombuffer(value.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()
            for value in column]


def _pieces(order: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """For sorted numbers below ``n``: each number that occurs and where."""
    ends = np.searchsorted(order, np.arange(n + 1))
    for number in np.flatnonzero(np.diff(ends)).tolist():
        yield number, slice(ends[number], ends[number + 1])


def front_code(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the prefix that each row of sorted distinct strings shares with the one
    before it, and the rest of all rows."""
    shared = np.zeros(len(strings), np.uint8)
    if len(strings) > 1:
        shared[1:] = (strings[1:] != strings[:-1]).argmax(1)
    return shared, strings[np.arange(strings.shape[1]) >= shared[:, None]]


def front_decode(shared: np.ndarray, rest: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The strings of one or more front-coded runs in a row."""
    strings = np.zeros((len(shared), width), np.uint8)
    strings[np.arange(width) >= shared[:, None]] = rest
    rows = np.arange(len(shared))
    for column in range(int(shared.max(initial=0))):
        source = np.maximum.accumulate(np.where(shared <= column, rows, 0))
        strings[:, column] = strings[source, column]
    return strings


def merge_runs(strings: list[bytes], shared: list[int], ends: list[int], width: int = WIDTH
               ) -> tuple[list[int], list[int]]:
    """Merge sorted runs with a loser tree that never compares a known common prefix again.

    Run ``i`` is ``strings[ends[i - 1]:ends[i]]``; ``shared`` is the length of the
    prefix that a string has in common with the one before it in its run. Returns
    the order of all strings, and for each the prefix it shares with the one before.
    """
    n_runs = len(ends)
    at = [0, *ends[:-1]]
    leaves = 1 << max(0, n_runs - 1).bit_length()
    losers, known = [-1] * leaves, [-1] * leaves  # by node: the run and its known prefix

    def play(run: int, prefix: int, node: int) -> tuple[int, int]:
        """The winner at a node; the loser stays there with the prefix it shares with it."""
        other, others = losers[node], known[node]
        if prefix > others:
            return run, prefix
        if others > prefix:
            losers[node], known[node] = run, prefix
            return other, others
        if prefix < 0:
            return run, prefix
        a, b = strings[at[run]], strings[at[other]]
        if a[prefix:] == b[prefix:]:
            known[node] = width
            return run, prefix
        first = prefix
        while a[first] == b[first]:
            first += 1
        if a[first] < b[first]:
            known[node] = first
            return run, prefix
        losers[node], known[node] = run, first
        return other, others

    winners = [(run, 0) if run < n_runs and at[run] < ends[run] else (-1, -1)
               for run in range(leaves)]
    for level in range(leaves.bit_length() - 2, -1, -1):
        first = 1 << level
        for i in range(first):
            losers[first + i], known[first + i] = winners[2 * i + 1]
            winners[i] = play(*winners[2 * i], first + i)
    run, prefix = winners[0]
    order, prefixes = [], []
    while prefix >= 0:
        order.append(at[run])
        prefixes.append(prefix)
        at[run] += 1
        prefix = shared[at[run]] if at[run] < ends[run] else -1
        node = (run + leaves) >> 1
        while node:
            # As in play(), without the call where the known prefixes differ.
            others = known[node]
            if others > prefix:
                other = losers[node]
                losers[node], known[node] = run, prefix
                run, prefix = other, others
            elif others == prefix and prefix >= 0:
                run, prefix = play(run, prefix, node)
            node >>= 1
    return order, prefixes


def _is_whole(strings: np.ndarray, before: int) -> np.ndarray:
    """Whether the passage that begins ``before`` bytes before the anchor lies in the text."""
    whole = strings[:, PASSAGE - before - 1] > 0
    return whole & (strings[:, PASSAGE + before - 1] > 0) if before else whole


def whole_passages(strings: np.ndarray) -> np.ndarray:
    """The passages around each anchor that its text holds, one bit for each as below."""
    found = np.zeros(len(strings), np.uint32)
    for before in range(BEFORE + 1):
        found |= _is_whole(strings, before).astype(np.uint32) << np.uint32(before)
    return found


def repeats_around(strings: np.ndarray, prefixes: np.ndarray, context: np.ndarray,
                   keys: np.ndarray) -> np.ndarray:
    """Which passages around each anchor also occur under a smaller key.

    ``strings`` are the distinct sorted contexts: ``PASSAGE`` bytes from the
    anchor on, then ``BEFORE`` bytes backwards from it, 0 beyond the text's ends.
    ``prefixes`` are the lengths of the prefix that each shares with the one
    before. Anchors have a ``context`` and their document's key. Bit ``o`` of the
    result stands for the passage that begins ``o`` bytes before the anchor.
    """
    least = np.full(len(strings), _LAST)
    np.minimum.at(least, context, keys)
    left = np.ascontiguousarray(strings[:, PASSAGE:]).view(f"S{BEFORE}").ravel()
    left, left_rank = np.unique(left, return_inverse=True)
    grid = np.frombuffer(left.tobytes(), np.uint8).reshape(-1, BEFORE)
    left_prefixes = np.zeros(len(grid), np.int64)
    left_prefixes[1:] = (grid[1:] != grid[:-1]).argmax(1)
    found = np.zeros(len(keys), np.uint32)
    for before in range(BEFORE + 1):
        after = PASSAGE - before
        whole = _is_whole(strings, before)
        same = (np.cumsum(prefixes < after) * (len(left) + 1)
                + np.cumsum(left_prefixes < before)[left_rank])[whole]
        groups, group = np.unique(same, return_inverse=True)
        first = np.full(len(groups), _LAST)
        np.minimum.at(first, group, least[whole])
        smallest = np.full(len(strings), _LAST)
        smallest[whole] = first[group]
        found |= (smallest[context] < keys).astype(np.uint32) << np.uint32(before)
    return found


def _binary(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second bytes and so on.

    High bytes are mostly alike, so a shuffle compresses them well in this order.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def with_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``spans``, the repeated parts of each text in bytes, and ``kept``, the rest of it.

    A byte is repeated if a string of ``PASSAGE`` bytes covers it that also begins
    in a document with a smaller key. Texts are compared as UTF-8 and as they are
    given, not as they are after the cut.

    ``key`` is an integer. A null key counts as larger than all others; rows with
    equal keys do not affect each other. A null text is empty. Columns of
    ``docs`` named ``spans`` or ``kept`` are replaced.
    """
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("spans", "kept")]
    return _cut_rows(docs, key, text, whole_characters=False).select(*columns, "spans", "kept")


def _cut_rows(docs: DataFrame, key: str, text: str, whole_characters: bool) -> DataFrame:
    """``row`` with the columns of ``docs``, ``spans`` and ``kept``.

    With ``whole_characters``, only characters of which all bytes are repeated are cut.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "passages")
    (docs.select(F.monotonically_increasing_id().alias("number"),
                 F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("key"),
                 F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
     .write.parquet(path, compression="zstd"))
    numbered = spark.read.parquet(path)
    texts = numbered.select("number", F.col("row")[text].alias("text"))
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text") + PASSAGE), F.lit(0)),
                           F.count("*")).first()
    n_chunks = size // CHUNK_BYTES + rows // 500_000 + 1
    n_ranges = max(32, size // RANGE_BYTES)
    limits = _range_limits(texts, size, n_ranges)
    chunks = numbered.select(
        F.pmod(F.xxhash64("number"), F.lit(n_chunks)).cast("int").alias("chunk"), "number", "key", "row")
    row_type = chunks.schema["row"].dataType.simpleString()
    text_field = docs.columns.index(text)

    def in_order(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """The rows of a chunk by number, their texts in one array and where each begins."""
        group = group.sort_by("number")
        return group, *_whole(pc.struct_field(group["row"], text_field))

    def anchor_codes(group: pa.Table) -> pa.Table:
        _, data, bounds = in_order(group)
        _, of_text, hashes = find_anchors(data, bounds)
        bucket, codes = anchor_codes_by_bucket(of_text, hashes, n_ranges)
        parts = [(b, _steps(codes[at])) for b, at in _pieces(bucket, n_ranges)]
        return pa.table({"bucket": pa.array([b for b, _ in parts], pa.int32()),
                         "chunk": pa.array([group["chunk"][0].as_py()] * len(parts), pa.int32()),
                         "codes": pa.array([c for _, c in parts], pa.binary())})

    def shared_codes(group: pa.Table) -> pa.Table:
        codes = _from_steps(group["codes"])
        source = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        codes = np.concatenate(codes)
        shared = (codes & np.uint64(1)) > 0
        codes >>= np.uint64(1)
        order = np.argsort(codes)
        same = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
        shared[order[same]] = shared[order[same + 1]] = True
        codes = codes[shared]
        parts = [(i, _steps(codes[p])) for i, p in _pieces(source[shared], len(group))]
        return pa.table({"chunk": group["chunk"].take(pa.array([i for i, _ in parts], pa.int64())),
                         "codes": pa.array([c for _, c in parts], pa.binary())})

    def sorted_runs(group: pa.Table, codes: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in _RUN}
        if len(group) and len(codes):
            group, data, bounds = in_order(group)
            chunk = group["chunk"][0].as_py()
            places, of_text, hashes = find_anchors(data, bounds)
            wanted = np.isin(hashes >> _BUCKET_BITS, np.concatenate(_from_steps(codes["codes"])))
            places, of_text = places[wanted], of_text[wanted]
            strings = np.zeros((len(places), WIDTH), np.uint8)
            for column in range(WIDTH):
                at = places + column if column < PASSAGE else places - (column - PASSAGE) - 1
                inside = (at >= bounds[of_text]) & (at < bounds[of_text + 1])
                strings[inside, column] = data[at[inside]] + 1  # no byte of UTF-8 is 255
            distinct, string = np.unique(strings.view(f"S{WIDTH}").ravel(), return_inverse=True)
            order = np.argsort(string, kind="stable")
            string, places, keys = string[order], places[order], group["key"].to_numpy()[of_text[order]]
            to = np.searchsorted(limits, distinct.astype(f"S{ANCHOR}"), "right")
            distinct = np.frombuffer(distinct.tobytes(), np.uint8).reshape(-1, WIDTH)
            least = np.full(len(distinct), _LAST)
            np.minimum.at(least, string, keys)
            later = keys > least[string]
            if later.any():
                found = whole_passages(distinct)[string[later]]
                for name, value in zip(_RUN, (-1 - chunk, chunk, b"", b"", b"",
                                              _binary(places[later].astype(np.uint32)), b"",
                                              _binary(found))):
                    out[name].append(value)
            string, places, keys = string[~later], places[~later], keys[~later]
            for number, part in _pieces(to, len(limits) + 1):
                shared, rest = front_code(distinct[part])
                here = slice(*np.searchsorted(string, [part.start, part.stop]))
                for name, value in zip(_RUN, (
                        number, chunk, _binary(shared),
                        pa.compress(rest.tobytes(), "zstd", asbytes=True),
                        _binary((string[here] - part.start).astype(np.uint32)),
                        _binary(places[here].astype(np.uint32)), _binary(keys[here]), b"")):
                    out[name].append(value)
        return pa.table({name: pa.array(values, pa.int32() if i < 2 else pa.binary())
                         for i, (name, values) in enumerate(out.items())})

    def merged(group: pa.Table) -> pa.Table:
        if group["range"][0].as_py() < 0:  # what a chunk found by itself
            return group.select(["chunk", "places", "found"])
        runs = _arrays(group["shared"], np.uint8)
        shared = np.concatenate(runs)
        rest = [pa.decompress(value.as_buffer(), WIDTH * len(run) - int(run.sum(dtype=np.int64)), "zstd")
                for value, run in zip(group["rest"], runs)]
        strings = front_decode(shared, np.concatenate([np.frombuffer(r, np.uint8) for r in rest]))
        ends = np.cumsum([len(run) for run in runs])
        packed = strings.tobytes()
        order, prefixes = merge_runs([packed[i:i + WIDTH] for i in range(0, len(packed), WIDTH)],
                                     shared.tolist(), ends.tolist())
        order, prefixes = np.array(order), np.array(prefixes)
        new = prefixes < WIDTH
        new[:1] = True
        context = np.empty(len(order), np.int64)
        context[order] = np.cumsum(new) - 1
        anchors = _arrays(group["string"], np.uint32)
        source = np.repeat(np.arange(len(group)), [len(a) for a in anchors])
        first_string = np.concatenate(([0], ends[:-1]))
        found = repeats_around(strings[order[new]], prefixes[new],
                               context[np.concatenate(anchors) + first_string[source]],
                               np.concatenate(_arrays(group["keys"], np.int64)))
        hit = found > 0
        places, found = np.concatenate(_arrays(group["places"], np.uint32))[hit], found[hit]
        parts = [(i, _binary(places[p]), _binary(found[p]))
                 for i, p in _pieces(source[hit], len(group))]
        return pa.table({"chunk": group["chunk"].take(pa.array([p[0] for p in parts], pa.int64())),
                         "places": pa.array([p[1] for p in parts], pa.binary()),
                         "found": pa.array([p[2] for p in parts], pa.binary())})

    def cut(group: pa.Table, repeats: pa.Table) -> pa.Table:
        group, data, bounds = in_order(group)
        change = np.zeros(len(data) + 1, np.int32)
        if len(repeats):
            places = np.concatenate(_arrays(repeats["places"], np.uint32)).astype(np.int64)
            found = np.concatenate(_arrays(repeats["found"], np.uint32))
            begins = np.zeros(len(data), bool)
            for before in range(BEFORE + 1):
                begins[places[(found >> np.uint32(before) & np.uint32(1)) > 0] - before] = True
            begins = np.flatnonzero(begins)
            change[begins] += 1
            change[begins + PASSAGE] -= 1
        covered = np.cumsum(change[:-1]) > 0
        if whole_characters and len(data):
            character = np.cumsum((data & 0xC0) != 0x80)
            covered = np.bincount(character, ~covered)[character] == 0
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts = covered & (edge[:-1] | ~np.concatenate(([False], covered[:-1])))
        ends = covered & (edge[1:] | ~np.concatenate((covered[1:], [False])))
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        first = np.searchsorted(starts, bounds)
        of_text = np.repeat(bounds[:-1], np.diff(first))
        spans = pa.ListArray.from_arrays(
            pa.array(first, pa.int32()),
            pa.StructArray.from_arrays([pa.array(starts - of_text), pa.array(ends - of_text)],
                                       names=["start", "end"]))
        rest = data[~covered]
        offsets = np.concatenate(([0], np.cumsum(~covered)))[bounds]
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(group), [None, pa.py_buffer(offsets), pa.py_buffer(rest)])
        return pa.table({"row": group["row"], "spans": spans, "kept": kept.cast(pa.binary())})

    by_chunk = chunks.groupBy("chunk")
    codes = (by_chunk.applyInArrow(anchor_codes, "bucket int, chunk int, codes binary")
             .groupBy("bucket").applyInArrow(shared_codes, "chunk int, codes binary"))
    runs = by_chunk.cogroup(codes.groupBy("chunk")).applyInArrow(
        sorted_runs, "range int, chunk int, shared binary, rest binary, string binary, "
                     "places binary, keys binary, found binary")
    repeats = runs.groupBy("range").applyInArrow(merged, "chunk int, places binary, found binary")
    return (by_chunk.cogroup(repeats.groupBy("chunk"))
            .applyInArrow(cut, f"row {row_type}, spans array<struct<start:long,end:long>>, kept binary"))


_RUN = ["range", "chunk", "shared", "rest", "string", "places", "keys", "found"]


def _anchor_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first ``ANCHOR`` bytes of the suffix at each passage's anchor, as they are sorted."""
    for batch in batches:
        data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8)
        if len(data):
            first = np.arange(0, len(data), PASSAGE)
            hashes = gram_hashes(data, ANCHOR)[first[:, None] + np.arange(BEFORE + 1)]
            heads = data[(first + hashes.argmin(1))[:, None] + np.arange(ANCHOR)] + 1
            yield pa.RecordBatch.from_arrays([pa.array(map(bytes, heads), pa.binary())], ["head"])


def _range_limits(texts: DataFrame, size: int, n_ranges: int) -> np.ndarray:
    """First bytes at which the ranges of suffixes begin, even for passages from all texts.

    Suffixes that share an anchor stay in one range, as no limit is longer than it.
    The limits decide how evenly the work is spread, not what is found.
    """
    step = F.lit(size // (n_ranges * PASSAGES_PER_RANGE) + 1)
    first = F.pmod(F.xxhash64("number"), step) + 1
    last = (F.octet_length("text") - PASSAGE + 1).cast("long")
    data = F.col("text").cast("binary")
    some = texts.where(first <= last).select(F.explode(F.transform(
        F.sequence(first, last, step),
        lambda place: F.substr(data, place.cast("int"), F.lit(PASSAGE)))))
    ranges = (some.mapInArrow(_anchor_heads, "head binary").repartitionByRange(n_ranges, "head")
              .groupBy(F.spark_partition_id()).agg(F.min("head").alias("head")))
    heads = [bytes(row.head) for row in ranges.select("head").collect()]
    return np.array(sorted(heads)[1:], f"S{ANCHOR}")


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without what an earlier one holds too; those of which nothing is left go.

    Characters stay whole. The columns are those of ``docs``.
    """
    changed = F.size("spans") > 0
    rest = F.when(changed, F.col("kept").cast("string")).otherwise(F.col("row")[text])
    return (_cut_rows(docs, key, text, whole_characters=True)
            .where(~changed | (F.length("kept") > 0))
            .select(*[rest.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]))
