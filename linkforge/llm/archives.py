"""Write web pages to WARC archives, read them back, and index their captures in order.

Spark's text writer and reader carry the archives: records end with the empty line that
the format asks for, and a record can be told from the text inside another one because
its id begins with the random id of the archive.  So archives of any size are split over
tasks, in any store that Spark can reach.

The index is built by an external merge.  Tasks read their part of the captures, sort it
by URL key and time into runs, and cut the runs at sampled keys.  The parts of all runs
between two such keys are then merged by a loser tree, which compares each capture only
on its way from one leaf to the root.  Keys, times and ids together set the limits, so
the captures of one very frequent URL are also dealt over many merges.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.llm.tables import NO_ID, stored

SMALLEST_REVISIT = 100
RUN_CAPTURES = 1 << 18
MERGE_CAPTURES = 1 << 17
_SAMPLED_PER_MERGE = 32
_BREAK = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ORDER = ["url_key", "captured_at", "page"]


def url_key(url: Column) -> Column:
    """The URL with its host's parts reversed, so that pages of one site sort together; scheme and fragment are left out."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2)), F.lit(""))


def _record_start(archive: str) -> str:
    return f"WARC/1.1{_BREAK}WARC-Record-ID: <urn:uuid:{archive}#"


def _in_utc(time: Column) -> Column:
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def write_archive(pages: DataFrame, path: str, captured_at: Column | None = None) -> str:
    """Write a record for every row of ``pages`` to a new archive in the folder ``path``; returns the archive's id.

    ``pages`` has ``page_id``, ``url`` and ``html``.  ``captured_at`` gives the time of a
    capture; by default it is the time of writing.

    Of pages with equal ``html`` of at least 100 bytes, those with the smallest
    ``page_id`` are responses.  All others are revisits, which refer to it and don't hold
    the html again.  Null html is empty, and pages without an id are always responses.
    Rows that repeat in full get a record each.  Other columns are not written.
    """
    archive = str(uuid.uuid4())
    info = _BREAK.join([
        "WARC/1.1", f"WARC-Record-ID: <urn:uuid:{archive}>", "WARC-Type: warcinfo",
        "Content-Type: application/warc-fields", "Content-Length: 0", "", "",
    ])
    spark = pages.sparkSession
    spark.createDataFrame([(info,)], "record string").coalesce(1).write.text(f"{path}/info", lineSep=2 * _BREAK)

    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id",
        F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        html.alias("html"),
        _in_utc(F.current_timestamp() if captured_at is None else captured_at).alias("time"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    size = F.octet_length("html")
    same = pages.where(size >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    # Stored, so that its size is known and Spark sends it to all tasks only if it is small.
    same = stored(same.where("first < last").select("digest", "first"), "repeated-pages")
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), size, F.lit(2 * _BREAK)
    )
    start = F.lit(_record_start(archive))
    record = F.concat_ws(
        _BREAK,
        F.concat(start, F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), "time"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <urn:uuid:{archive}#"), "first", F.lit(">"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(head) + F.when(revisit, 0).otherwise(size)),
        F.lit(""),
        F.concat(head, F.when(revisit, "").otherwise(F.col("html"))),
    )
    pages.join(same, "digest", "left").select(record).write.text(f"{path}/records", lineSep=2 * _BREAK)
    return archive


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive that ``write_archive`` made.

    Returns ``page_id``, ``url``, ``captured_at``, ``record_type`` (response or revisit),
    ``refers_to`` (the page that a revisit repeats), ``payload`` (binary, null for
    revisits), ``payload_bytes`` and ``payload_digest`` of the full payload, and ``file``.
    """
    info = spark.read.text(f"{path}/info", wholetext=True).first()[0]
    start = _record_start(info.partition("<urn:uuid:")[2].partition(">")[0])
    rows = spark.read.text(f"{path}/records", lineSep=2 * _BREAK + start)
    # The first record of a file still has its start.
    record = F.when(F.startswith("value", F.lit(start)), F.substring("value", F.lit(len(start) + 1), F.char_length("value")))
    parts = F.split(record.otherwise(F.col("value")), 2 * _BREAK, 3)
    rows = rows.select(parts.alias("part"), F.col("_metadata.file_path").alias("file"))

    def field(part: int, name: str) -> Column:
        return F.nullif(F.regexp_extract(F.col("part")[part], f"(?m)^{name}: ?(.*)$", 1), F.lit(""))

    kind, size = field(0, "WARC-Type"), field(1, "Content-Length").cast("long")
    # The last record of a file still has the empty line behind it.
    payload = F.when(kind == "response", F.substring(F.col("part")[2].cast("binary"), F.lit(1), size.cast("int")))
    rows = rows.select(
        F.nullif(F.regexp_extract(F.col("part")[0], "^(-?[0-9]*)>", 1), F.lit("")).cast("long").alias("page_id"),
        field(0, "WARC-Target-URI").alias("url"),
        F.to_timestamp(field(0, "WARC-Date")).alias("captured_at"),
        kind.alias("record_type"),
        F.regexp_extract(field(0, "WARC-Refers-To"), "#(-?[0-9]+)>", 1).cast("long").alias("refers_to"),
        payload.alias("payload"),
        size.alias("size"),
        field(0, "WARC-Payload-Digest").alias("digest"),
        "file",
    )
    return rows.select(
        "page_id", "url", "captured_at", "record_type", "refers_to", "payload",
        F.coalesce(F.octet_length("payload"), "size").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "file",
    )


def merged_order(keys: list, ends: list[int]) -> list[int]:
    """The places of ``keys`` in ascending order.

    ``keys`` is a row of runs, each in order, and ``ends`` holds the end of every run.
    Each inner node of the tree keeps the run that lost there, so a new head only meets
    the losers on its way up.  Equal keys keep the order of their runs.
    """
    runs, done = len(ends), (1,)
    at = [0, *ends[:-1]]

    def head(run: int) -> tuple:
        return (0, keys[at[run]], run) if at[run] < ends[run] else done

    heads = [head(run) for run in range(runs)]
    losers: list[int | None] = [None] * max(runs, 1)

    def climb(run: int) -> None:
        node = (run + runs) // 2
        while node and losers[node] is not None:
            if heads[losers[node]] < heads[run]:
                run, losers[node] = losers[node], run
            node //= 2
        losers[node] = run

    for run in range(runs):
        climb(run)
    order = []
    while runs and heads[losers[0]] != done:
        run = losers[0]
        order.append(at[run])
        at[run] += 1
        heads[run] = head(run)
        climb(run)
    return order


def _keys(captures: pa.StructArray | pa.Table) -> list[tuple]:
    columns = [captures.field(c) if isinstance(captures, pa.StructArray) else captures.column(c) for c in _ORDER]
    return list(zip(*(c.to_pylist() for c in columns), strict=True))


def _sorted_runs(rows: DataFrame, limits: list[tuple], run_captures: int) -> DataFrame:
    """``part`` and ``captures``: the piece of one sorted run between two neighbouring limits."""

    def piece(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        run = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in _ORDER]).combine_chunks()
        keys = _keys(run)
        cuts = [0, *(bisect_right(keys, limit) for limit in limits), len(keys)]
        part = [i for i in range(len(cuts) - 1) if cuts[i] < cuts[i + 1]]
        offsets = pa.array([cuts[i] for i in part] + [len(keys)], pa.int32())
        captures = pa.ListArray.from_arrays(offsets, run.to_struct_array().combine_chunks())
        return pa.record_batch({"part": pa.array(part, pa.int32()), "captures": captures})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= run_captures:
                yield piece(held)
                held = []
        if sum(map(len, held)):
            yield piece(held)

    return rows.mapInArrow(sort, f"part int, captures array<{rows.schema.simpleString()}>")


def capture_histories(captures: DataFrame, run_captures: int = RUN_CAPTURES, merge_captures: int = MERGE_CAPTURES) -> DataFrame:
    """All captures with ``url_key`` and ``position``, their place in order of URL key, time and page from 1.

    ``captures`` has ``page_id``, ``url`` and ``captured_at``; its other columns are
    kept, unless they have one of the two new names.  Rows without a URL, a time or an id
    come before those that have one.  Equal rows get neighbouring places.
    """
    columns = [c for c in captures.columns if c not in ("url_key", "position")]
    rows = captures.select(
        url_key(F.col("url")).alias("url_key"),
        F.coalesce(F.unix_micros("captured_at"), F.lit(NO_ID)).alias("captured_at"),
        F.coalesce("page_id", F.lit(NO_ID)).alias("page"),
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("capture"),
    )
    rows = stored(rows, "captures")
    spark, total = rows.sparkSession, rows.count()
    merges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // merge_captures)
    wanted = merges * _SAMPLED_PER_MERGE
    sample = rows.select(*_ORDER).sample(min(1.0, wanted / max(total, 1)), seed=1).limit(2 * wanted)
    sample = sorted(tuple(r) for r in sample.collect())
    limits = sample[_SAMPLED_PER_MERGE - 1 :: _SAMPLED_PER_MERGE]
    runs = stored(_sorted_runs(rows, limits, run_captures), "capture-runs")

    sizes = runs.groupBy("part").agg(F.sum(F.size("captures")).alias("captures"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("captures").over(earlier), F.lit(0)).alias("before")
    runs = runs.join(F.broadcast(sizes.select("part", before)), "part")
    kind = rows.schema["capture"].dataType.simpleString()

    def merge(part: pa.Table) -> pa.Table:
        lists = part.column("captures").combine_chunks()
        ends = lists.value_lengths().to_numpy(zero_copy_only=False).cumsum().tolist()
        inside = lists.flatten()
        order = pa.array(merged_order(_keys(inside), ends), pa.int64())
        first = part.column("before")[0].as_py() + 1
        ordered = inside.take(order)
        position = pa.array(range(first, first + len(order)), pa.int64())
        return pa.table({"url_key": ordered.field("url_key"), "position": position, "capture": ordered.field("capture")})

    merged = runs.groupBy("part").applyInArrow(merge, f"url_key string, position long, capture {kind}")
    return merged.select(*[F.col("capture").getField(c).alias(c) for c in columns], "url_key", "position")
