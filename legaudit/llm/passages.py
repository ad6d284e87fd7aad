"""Passages that repeat across documents, wherever in a text they stand.

Every run of ``WINDOW`` words is taken as a paragraph whose MinHash value is the least hash
of its five-word shingles. Neighbouring paragraphs mostly share it, so a text needs one
row for about every sixteen words, and any two texts that share a run of ``WINDOW`` words
share a value: banding at its highest recall. Only places whose value also occurs in
another document get their surrounding words, which are compared word by word with those
of the value's first place. That place may have other surroundings than two later ones
have in common, so every run of words that differs from it is also looked up by a hash of
the whole run, which finds all exact copies. Confirmed passages that overlap or match form a component.
The first place keeps its copy of all that was confirmed with it, so that whatever is
removed elsewhere stays whole in one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legaudit.llm.text import WordHashes, shingles, words_of
from legaudit.operators.graph import connected_components
from legaudit.session import ensure_checkpoint_dir

SHINGLE = 5
WINDOW = 34
#: Words compared on each side of a shared value.
AROUND = 48
#: Share of words that must agree between two copies of a passage.
ALIKE = 0.8
#: Documents with one value that a task compares; more common values go to several tasks.
SHARE = 2000


def _saved(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the least value of each window of shingles stands, and its first window."""
    width = WINDOW - SHINGLE + 1
    if len(values) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(values, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)), return_index=True)


def _runs(first: np.ndarray, wanted: np.ndarray, windows: int, more: int) -> np.ndarray:
    """How many runs of ``WINDOW + more`` words begin with the windows of each place.

    A run counts only if the values of all its windows are wanted: others have no copy.
    """
    unwanted = np.append(np.where(wanted, windows, first), windows)
    following = np.minimum.accumulate(unwanted[::-1])[::-1][1:]
    return np.maximum(np.minimum(np.append(first[1:], windows), following - more) - first, 0)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: id and MinHash values of all paragraphs of a text."""
    hashes = WordHashes()
    for batch in batches:
        rows, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for row, text in enumerate(batch.column("text")):
            values = shingles(hashes.of(words_of(text.as_py())), SHINGLE)
            found = np.unique(values[_places(values)[0]])
            keys.append(found), rows.append(np.full(len(found), row))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(np.concatenate(rows))),
             pa.array(np.concatenate(keys).view(np.int64))], ["id", "key"])


def _surroundings(min_words: int, side: int):
    """Task function: for each wanted value of a text its place and the words around it.

    ``first`` marks the values whose first document this is. ``back`` words before the place
    begins the first of ``runs`` runs of ``min_words`` words that may have copies.
    """
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for batch in (whole.slice(at, 200) for at in range(0, len(whole), 200)):
                rows, keys, places, around, first, back, runs = [], [], [], [], [], [], []
                for row, (text, wanted, led) in enumerate(zip(*map(batch.column, ("text", "keys", "led")))):
                    led = set(led.as_py())
                    words = hashes.of(words_of(text.as_py()))
                    values = shingles(words, SHINGLE)
                    found, begins = _places(values)
                    known = np.isin(values[found].view(np.int64), wanted.values.to_numpy())
                    count = _runs(begins, known, len(words) - WINDOW + 1, min_words - WINDOW)
                    back.extend((found - begins)[known].tolist()), runs.extend(count[known].tolist())
                    padded = np.zeros(len(words) + 2 * side, np.uint16)
                    padded[side:-side] = words.astype(np.uint16) | np.uint16(1)
                    for place in found[known].tolist():
                        rows.append(row), places.append(place)
                        keys.append(int(values[place].view(np.int64)))
                        first.append(keys[-1] in led)
                        around.append(padded[place:place + 2 * side].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(keys, pa.int64()),
                     pa.array(places, pa.int64()), pa.array(around, pa.binary()), pa.array(first, pa.bool_()),
                     pa.array(back, pa.int16()), pa.array(runs, pa.int16())],
                    ["id", "key", "place", "around", "first", "back", "runs"])
    return surroundings


def _reach(same: np.ndarray) -> np.ndarray:
    """How far, from the first column on, at least ``ALIKE`` of the words agree."""
    steps = np.arange(1, same.shape[1] + 1)
    good = same & (same.cumsum(axis=1) >= ALIKE * steps)
    return (good * steps).max(axis=1)


def _other_runs(words: np.ndarray, same: np.ndarray, back: np.ndarray, runs: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and hash of the runs of ``width`` words that are not all the ``same``."""
    agreed = np.pad(same.cumsum(axis=1, dtype=np.int16), ((0, 0), (1, 0)))
    rows = np.repeat(np.arange(len(runs)), runs)
    starts = np.arange(len(rows)) - np.repeat(runs.cumsum() - runs, runs) + (same.shape[1] // 2 - back)[rows]
    other = agreed[rows, starts + width] - agreed[rows, starts] < width
    rows, starts = rows[other], starts[other]
    times = np.random.default_rng(1).integers(0, 2**63, width, np.uint64) * np.uint64(2) + np.uint64(1)
    hashes = np.zeros(len(rows), np.uint64)
    for k in range(width):
        hashes += words[rows, starts + k] * times[k]
    return rows, starts - same.shape[1] // 2, hashes.view(np.int64)


def _with_first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """The places to compare and, row by row, the first places of their values."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.concat_batches([held, batch]) if held else batch
        key, share, place, first = (batch.column(c).to_numpy(zero_copy_only=False)
                                    for c in ("key", "share", "place", "first"))
        opens = np.append(True, (key[1:] != key[:-1]) | (share[1:] != share[:-1]))
        lead = np.maximum.accumulate(np.where(opens, np.arange(len(batch)), 0))
        held = batch.slice(lead[-1], 1)
        rest = np.flatnonzero(first[lead] & (~first | (place > place[lead])))
        yield batch.take(pa.array(rest)), batch.take(pa.array(lead[rest]))


def _confirm(min_words: int, side: int):
    """Task function: spans of both documents where a passage of ``min_words`` agrees.

    Rows come sorted, each value's first place before the others that are compared with it.
    Runs that differ from the first place follow with their hash as key and a null ``kept``.
    Places in the first document itself have only these.
    """
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "key", "place", "start", "stop", "kept"]
        for batch, leads in _with_first_places(batches):
            one, other = (np.frombuffer(b"".join(rows.column("around").to_pylist()), np.uint16)
                          .reshape(-1, 2 * side) for rows in (batch, leads))
            same = (one == other) & (one != 0)
            left, right = _reach(same[:, :side][:, ::-1]), _reach(same[:, side:])
            apart = ~batch.column("first").to_numpy(zero_copy_only=False)
            long = pa.array(np.flatnonzero(apart & (left + right >= min_words)))
            left, right = left[long.to_numpy()], right[long.to_numpy()]
            for rows, kept in ((batch, False), (leads, True)):
                at = rows.column("place").take(long).to_numpy()
                spans = pa.table([rows.column("id").take(long), batch.column("key").take(long),
                                  pa.array(at), pa.array(at - left), pa.array(at + right)], names[:5])
                spans = spans.group_by(names[:3]).aggregate([("start", "min"), ("stop", "max")])
                spans = spans.select(["id", "key", "place", "start_min", "stop_max"]).append_column(
                    "kept", pa.array(np.full(len(spans), kept)))
                yield from spans.rename_columns(names).to_batches()
            back, runs = (batch.column(c).to_numpy().astype(np.int64) for c in ("back", "runs"))
            rows, starts, hashes = _other_runs(one, same, back, runs, max(min_words, WINDOW))
            starts = starts + batch.column("place").to_numpy()[rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(hashes), pa.array(starts), pa.array(starts),
                 pa.array(starts + max(min_words, WINDOW)), pa.nulls(len(rows), pa.bool_())], names)
    return confirm


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 45) -> DataFrame:
    """Every passage of at least ``min_words`` words that another document has too.

    Returns one row per passage and document: the id, ``start_word`` and ``stop_word``
    (exclusive), ``component_id`` (the same for all copies of a passage and all passages
    that overlap them), and ``kept``: false where the words can be removed because another
    document keeps its copy of them. A passage of which a document keeps only a part has a
    row for each part. All exact copies are found, and those of a value's first place may differ
    in a fifth of their words. Null, empty and
    shorter texts have no passages, and rows with a null id are left out. Rows that share
    an id are one document.
    """
    side = max(AROUND, min_words)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where(
        "id is not null and text is not null")
    kind = rows.schema["id"].dataType.simpleString()
    values = _saved(rows.mapInArrow(_values, f"id {kind}, key bigint"))
    shared = values.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                       F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    shared = _saved(shared.where("first_id < last_id").drop("last_id"))
    led = F.collect_set(F.when(F.col("id") == F.col("first_id"), F.col("key")))
    wanted = values.join(shared, "key").groupBy("id").agg(F.collect_set("key").alias("keys"), led.alias("led"))
    around = rows.join(wanted.hint("shuffle_hash"), "id").select("id", "text", "keys", "led").mapInArrow(
        _surroundings(max(min_words, WINDOW), side),
        f"id {kind}, key bigint, place bigint, around binary, first boolean, back smallint, runs smallint")
    # Surroundings are the bulk of the data: they are shuffled once and not saved.
    common = F.broadcast(shared.where("shares > 1").select("key", "shares"))
    shares = F.coalesce("shares", F.lit(1))
    dealt = F.when(F.col("first"), F.sequence(F.lit(1), shares)).otherwise(F.array(F.pmod(F.hash("id"), shares) + 1))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = (around.join(common, "key", "left").withColumn("share", F.explode(dealt)).drop("shares")
              .repartition(parts, "key", "share")
              .sortWithinPartitions("key", "share", F.desc("first"), "place", "around"))
    spans = _saved(places.mapInArrow(
        _confirm(min_words, side), f"id {kind}, key bigint, place bigint, start bigint, stop bigint, kept boolean"))
    runs = spans.where("kept is null").drop("kept")
    copied = runs.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    copied = runs.join(copied.where("first_id < last_id"), "key").withColumn("kept", F.col("id") == F.col("first_id"))
    spans = spans.where("kept is not null").unionByName(copied.select(spans.columns))
    return _components(spans.groupBy("id", "key", "place", "kept").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")), id_col)


def _parts(start: str, stop: str, held: str) -> Column:
    """A passage cut into the stretches ``held``, in order, and what lies between them."""
    before = F.transform(held, lambda h, k: F.struct(
        F.when(k == 0, F.col(start)).otherwise(F.get(F.col(held), k - 1)["stop"]).alias("start"),
        h["start"].alias("stop"), F.lit(False).alias("kept")))
    after = F.struct(F.coalesce(F.get(F.col(held), F.size(held) - 1)["stop"], F.col(start)).alias("start"),
                     F.col(stop).alias("stop"), F.lit(False).alias("kept"))
    kept = F.transform(held, lambda h: F.struct(h["start"], h["stop"], F.lit(True).alias("kept")))
    return F.filter(F.concat(before, kept, F.array(after)), lambda p: p["start"] < p["stop"])


def _components(spans: DataFrame, id_col: str) -> DataFrame:
    """Merge the overlapping spans of each document and group them over documents."""
    in_text = Window.partitionBy("id").orderBy("start", "stop", "key", "kept")
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    held = F.when(F.col("kept"), F.col("stop"))
    opens = lambda reached: F.when(reached.isNull() | (reached <= F.col("start")), 1).otherwise(0)
    merged = spans.withColumns({"opens": opens(F.max("stop").over(before)),
                                "holds": F.when(F.col("kept"), opens(F.max(held).over(before)))})
    merged = merged.withColumns({"passage": F.sum("opens").over(in_text), "stretch": F.sum("holds").over(in_text)})
    least = F.min("key").over(Window.partitionBy("id", "passage"))
    merged = _saved(merged.withColumn("node", least))
    groups = connected_components(merged.select("node"), merged.select(
        F.col("key").alias("u"), F.col("node").alias("v")).distinct())
    ends = F.min("start").alias("start"), F.max("stop").alias("stop")
    stretches = merged.groupBy("id", "passage", "node", F.when(F.col("kept"), F.col("stretch")).alias("stretch")).agg(*ends)
    passages = stretches.groupBy("id", "passage", "node").agg(*ends, F.sort_array(F.collect_list(
        F.when(F.col("stretch").isNotNull(), F.struct("start", "stop")))).alias("held"))
    parts = passages.join(groups, "node").select("id", "component", F.explode(_parts("start", "stop", "held")).alias("part"))
    return parts.select(F.col("id").alias(id_col), F.col("part.start").alias("start_word"),
                        F.col("part.stop").alias("stop_word"), F.col("component").alias("component_id"), "part.kept")
