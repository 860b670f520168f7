"""WARC archives of web pages and their merged capture history.

Pages are written as WARC 1.1 records through Spark's text writer: a record is one text
value and the blank lines that end it are the line separator, so archives land on any file
system Spark can write. Reading an archive gives a run of captures sorted by URL key and
time; the runs are merged by a loser tree into one globally ordered history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.storage import saved
from marketpulse.session import run_dir

RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
PAGES_PER_ARCHIVE = 10_000  # about a gigabyte of pages, so that a task can hold an archive
CAPTURES_PER_TASK = 200_000
CAPTURE = "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
ORDER = ["url_key", "captured_at", "page_id"]


def write_archives(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES, pages_per_archive: int = PAGES_PER_ARCHIVE
) -> str:
    """Write a WARC record per row of ``pages (page_id, url, html)``; returns the folder of archives.

    An archive is a gzipped file of at most ``pages_per_archive`` records.

    The payload is ``html`` in UTF-8, empty for null. Of the rows with equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the largest ``page_id`` holds it and the
    others are revisits that refer to it; repeated rows of that page all hold it. Pages
    carry no capture time, so the record date counts their ids as seconds.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload.cast("binary")).alias("digest")
    )
    shared = (
        rows.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "holder")
    )
    marked = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("holder").isNotNull(), F.lit(False)))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    safe_url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    seconds = F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(4_102_444_800))  # before the year 2100
    date = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n")
    )
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.concat(F.replace(date.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))),
        F.coalesce(line("WARC-Target-URI", safe_url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            F.col("revisit"),
            F.concat(
                line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("holder").cast("string"), F.lit(">"))),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    path = run_dir(pages.sparkSession, "warc")
    writer = marked.select(record.alias("value")).write.option("maxRecordsPerFile", pages_per_archive)
    writer.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
    return path


def url_key(url: str) -> str:
    """Sort-friendly form of a URL: host labels reversed, then the path, without the scheme."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return f"{','.join(reversed(host.lower().split('.')))}){slash}{rest}"


def archive_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed WARC stream."""
    while file.readline():  # the version line
        fields = {}
        while (line := file.readline().decode().rstrip("\r\n")) != "":
            name, _, value = line.partition(": ")
            fields[name] = value
        block = file.read(int(fields["Content-Length"]))
        if file.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(f"record {fields.get('WARC-Record-ID')} does not end after its length")
        yield fields, block


def capture_of(fields: dict[str, str], block: bytes) -> dict:
    """Index entry of a record; a response's payload must match its digest."""
    header, _, payload = block.partition(b"\r\n\r\n")
    size = int(header.partition(b"Content-Length: ")[2].split(b"\r\n")[0])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    url = fields.get("WARC-Target-URI")
    return {
        "url_key": url_key(url or ""), "captured_at": fields["WARC-Date"], "page_id": number("WARC-Record-ID"), "url": url,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
    }


def sort_key(capture: dict) -> tuple:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is not None, page or 0


def merged_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs by a loser tree: every inner node keeps the loser of its match, so
    the next capture costs one comparison per level."""
    ended = (1,)
    key = lambda run: (0, *sort_key(runs[run][at[run]])) if at[run] < len(runs[run]) else ended
    at, count = [0] * len(runs), len(runs)
    heads = [key(run) for run in range(count)]
    losers = [-1] * max(count, 1)
    for run in range(count):
        node, winner = (run + count) // 2, run
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner  # node 0 holds the overall winner
    while count and heads[first := losers[0]] != ended:
        yield runs[first][at[first]]
        at[first] += 1
        heads[first] = key(first)
        node, winner = (first + count) // 2, first
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the archives of a folder, in one sorted run per archive."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())), 1 << 20)
                run = sorted((capture_of(*record) for record in archive_records(file)), key=sort_key)
                yield as_captures(run)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, CAPTURE)


def as_captures(rows: list[dict]) -> pa.RecordBatch:
    kinds = [field.split() for field in CAPTURE.split(", ")]
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in kinds])
    return pa.RecordBatch.from_pylist(rows, schema)


def capture_history(captures: DataFrame, captures_per_task: int = CAPTURES_PER_TASK) -> DataFrame:
    """All captures in global order of URL key, time and page, from runs that are sorted already.

    Every task gets one range of the order, of about ``captures_per_task`` rows, and cuts what
    arrives into ascending runs. More captures make more ranges, not larger ones.
    """
    runs = saved(captures, "capture_runs")
    ranges = max(runs.count() // captures_per_task + 1, int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split: list[list[dict]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if not split or sort_key(row) < sort_key(split[-1][-1]):
                    split.append([])
                split[-1].append(row)
        merged, rows = merged_runs(split), []
        for row in merged:
            rows.append(row)
            if len(rows) == 10_000:
                yield as_captures(rows)
                rows = []
        yield as_captures(rows)

    return runs.repartitionByRange(ranges, *ORDER).mapInArrow(merge, CAPTURE)
