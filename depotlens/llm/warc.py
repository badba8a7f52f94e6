"""WARC archives: writing pages as records, and reading records back whole.

Long responses are cut into segments: a first record and its continuations, which may lie anywhere in the
archives. Reading groups them by the record they continue, orders them by segment number, checks the total
length, and undoes the chunked transfer coding. A payload that occurs more than once is stored once; its
other records are revisits that refer to it.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from depotlens.llm.text import materialize, read
from depotlens.session import scratch_dir

# Characters of a transfer chunk and of a segment, and records in an archive file.
CHUNK_CHARS = 16_384
SEGMENT_CHARS = 262_144
RECORDS_PER_FILE = 4_000
# Bytes of record blocks that a reading task gathers before it passes them on.
BATCH_BYTES = 16 << 20
END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = (
    "record_id string, record_type string, uri string, digest string, refers_to string, "
    "origin_id string, segment int, total_length long, block binary"
)


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32: every 5 hex digits make 4 characters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32)


def _pieces(text: Column, length: int) -> Column:
    """``text`` cut into an array of strings of ``length`` characters; one empty string if it is empty."""
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.char_length(text) / length).cast("int"), F.lit(1)) - 1)
    return F.transform(starts, lambda i: F.substring(text, i * length + 1, F.lit(length)))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A WARC record; headers whose value is NULL are left out. The blank lines after it are the writer's."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, length), F.lit(END + END), block)


def write_archives(payloads: DataFrame, path: str) -> None:
    """Write ``payloads`` (``id``, ``rank``, ``uri``, ``payload``) as gzipped WARC files under ``path``.

    Among equal payloads the one with the largest ``rank`` is stored and the others become revisits of it.
    Rows that share an id get a number behind it. Payloads are sent in chunks, and long responses are cut
    into segments, both at character boundaries.
    """
    hashed = payloads.select("id", "rank", sha1_base32(F.col("payload")).alias("digest"))
    first = hashed.groupBy("digest").agg(F.max(F.struct("rank", "id")).alias("first")).select("digest", F.col("first.id").alias("stored"))
    of_id = hashed.join(first, "digest").select("id", "digest", "stored").distinct()
    numbered = payloads.withColumn("number", F.row_number().over(W.Window.partitionBy("id").orderBy("uri")))
    known = numbered.join(of_id, "id").withColumn("again", (F.col("id") != F.col("stored")) | (F.col("number") > 1))
    own = F.when(F.col("number") > 1, F.concat_ws("#", "id", "number")).otherwise(F.col("id"))

    chunks = F.filter(_pieces(F.col("payload"), CHUNK_CHARS), lambda c: c != "")
    framed = F.transform(chunks, lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(END), c, F.lit(END)))
    head = END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])
    body = F.when(F.col("again"), F.lit(head)).otherwise(F.concat(F.lit(head), F.concat_ws("", framed), F.lit("0" + END + END)))
    sent = known.select(own.alias("id"), "uri", "digest", "stored", "again", body.alias("body"))
    segments = sent.withColumn("segments", _pieces(F.col("body"), SEGMENT_CHARS))
    parts = segments.select("*", F.posexplode("segments").alias("place", "segment"))

    def named(value: Column) -> Column:
        return F.concat(F.lit("<"), value, F.lit(">"))

    later, count = F.col("place") > 0, F.size("segments")
    headers = [
        ("WARC-Type", F.when(later, "continuation").when(F.col("again"), "revisit").otherwise("response")),
        ("WARC-Record-ID", named(F.when(later, F.concat_ws(";", "id", "place")).otherwise(F.col("id")))),
        ("WARC-Date", F.lit("2000-01-01T00:00:00Z")),
        ("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(F.col("again"), F.lit(SAME_PAYLOAD))),
        ("WARC-Refers-To", F.when(F.col("again"), named(F.col("stored")))),
        ("WARC-Segment-Number", F.when(count > 1, F.col("place") + 1)),
        ("WARC-Segment-Origin-ID", F.when(later, named(F.col("id")))),
        ("WARC-Segment-Total-Length", F.when(later & (F.col("place") == count - 1), F.octet_length("body"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
    ]
    records = parts.select(_record(headers, F.col("segment")).alias("value"))
    writer = records.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple]:
    """The records of one archive, as rows of :data:`RECORD`, read one by one; their blocks are found by length."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        fields = {}
        while (line := archive.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        name = {k: fields[k].strip("<>") for k in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id") if k in fields}
        yield (
            name["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, name.get("warc-refers-to"),
            name.get("warc-segment-origin-id", name["warc-record-id"]), int(fields.get("warc-segment-number", 0)),
            int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
            archive.read(int(fields["content-length"])),
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, gzipped or not; columns of :data:`RECORD`.

    Records that are not cut have segment number 0. A task holds one packed archive and a few records at a time.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in RECORD.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"total_length": "Int64", "segment": "int32"})

        for batch in batches:
            for content in batch["content"]:
                packed = io.BytesIO(content)
                rows, size = [], 0
                for row in parse_records(gzip.GzipFile(fileobj=packed) if content[:2] == b"\x1f\x8b" else packed):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= BATCH_BYTES:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parsed, RECORD)


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response: its body, with chunked transfer coding undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not body or b"transfer-encoding: chunked" not in head.lower():
        return body
    at, parts = 0, []
    while (end := body.index(b"\r\n", at)) and (size := int(body[at:end].split(b";")[0], 16)):
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole responses and revisits from the records of an archive.

    Returns ``record_id``, ``record_type``, ``uri``, ``digest``, ``refers_to`` and ``payload`` (bytes).
    Segments are joined in the order of their numbers. The payload is NULL if a segment is missing or the
    length is not the stated one. Revisits have an empty payload of their own.
    """
    columns = ["record_type", "uri", "digest", "refers_to"]
    whole = records.where("segment = 0").select("record_id", *columns, "block")  # not cut: nothing to gather
    cut = records.where("segment > 0").groupBy(F.col("origin_id").alias("record_id")).agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns],
    )
    cut = cut.withColumn("block", F.aggregate("parts", F.lit(b""), lambda a, b: F.concat(a, b["block"])))
    intact = (F.element_at("parts", -1)["segment"] == F.size("parts")) & (F.octet_length("block") == F.col("total_length"))
    joined = whole.union(cut.select("record_id", *columns, F.when(intact, F.col("block")).alias("block")))

    @F.pandas_udf("binary")
    def decoded(blocks: pd.Series) -> pd.Series:
        return blocks.map(payload_of, na_action="ignore")

    return joined.select("record_id", *columns, decoded("block").alias("payload"))


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``path`` and read the archives back.

    Returns per page ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    (a page id). The length is counted on the payload read back, a revisit's on the response it refers
    to. NULL markup is an empty payload. Repeated rows each have a record.
    """
    html = F.coalesce("html", F.lit(""))
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.hex(F.xxhash64("url", html)))
    write_archives(pages.select(record_id.alias("id"), F.col("page_id").alias("rank"), F.col("url").alias("uri"), html.alias("payload")), path)

    records = reassemble(read_archives(pages.sparkSession, path))
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    found = materialize(records.select("record_id", "record_type", "digest", "refers_to", size))
    stored = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    page = [F.expr(f"try_cast(split({c}, ':')[2] AS bigint)") for c in ("record_id", "refers_to")]
    return found.join(stored, "refers_to", "left").select(
        page[0].alias("page_id"),
        F.when(F.col("record_type") == "revisit", F.col("stored_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        page[1].alias("refers_to"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page in new WARC files in the shared folder, and list the records read back."""
    return archive_pages(read(spark, folder, "pages"), scratch_dir(spark, f"warc-{uuid.uuid4().hex}"))
