"""Web archives (WARC 1.1): writing pages as records, and putting segmented records together.

An archive is a folder of gzip-compressed files. A page's record holds an HTTP response
whose body has chunked transfer framing. A record that is too long is cut: continuation
records carry the rest, with the first record's id, a segment number and, in the last one,
the total length. A page whose payload is the same as another's gets a revisit record.

Files are read as rows that begin with a record's first header line, so a file of any size
streams through a task. The writer starts a new chunk wherever a payload would show such
a line itself.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import ship_by_value, stored

ship_by_value(__name__)

LINE = "\r\n"
RECORD_START = f"WARC/1.1{LINE}WARC-Type: "
HTTP_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Transfer-Encoding: chunked{LINE}{LINE}"
CHUNK_CHARS = 1 << 13
SEGMENT_CHARS = 1 << 15
LEAST_REVISITED = 100
PAYLOAD = "page_id bigint, payload binary, complete boolean"


def _cut(text: Column, size: int) -> Column:
    """``text`` in pieces of ``size`` characters; an empty text has none."""
    last = F.floor((F.length(text) - 1) / size).cast("int")
    places = F.when(F.length(text) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _chunked(payload: str) -> Column:
    """A text column with chunked transfer framing."""
    shown = F.contains(F.col(payload), F.lit(RECORD_START))
    apart = F.when(shown, F.split(payload, r"(?<=WARC/1)(?=\.1\r\nWARC-Type: )")).otherwise(F.array(payload))
    chunks = F.flatten(F.transform(apart, lambda part: _cut(part, CHUNK_CHARS)))
    framed = F.transform(
        chunks, lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(LINE), c, F.lit(LINE))
    )
    return F.concat(F.array_join(framed, ""), F.lit(f"0{LINE}{LINE}"))


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines after the type, without those that are NULL, and the blank line."""
    lines = [F.concat(F.lit(f"{LINE}{name}: "), value.cast("string")) for name, value in fields]
    return F.concat(F.concat_ws("", *lines), F.lit(LINE + LINE))


def _record_id(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))


def archive_records(pages: DataFrame, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """``record``: the records of ``pages`` (page_id, url, html), each from its type on.

    Of pages with the same payload of at least 100 bytes, the one with the smallest page_id
    is written whole and the others refer to it. A NULL payload is written as an empty one.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    known = (
        pages.where(F.octet_length("html") >= LEAST_REVISITED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = pages.select("page_id", "digest").join(known, "digest").where("page_id != original")
    pages = pages.join(revisits.select("page_id", "original"), "page_id", "left")
    # A line break in a URL would end its header.
    common = [
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
    ]
    own_id = ("WARC-Record-ID", _record_id("page_id"))
    revisit = pages.where("original is not null").select(
        F.concat(
            F.lit("revisit"),
            _headers(own_id, *common, ("WARC-Refers-To", _record_id("original")), ("Content-Length", F.lit(0))),
        ).alias("record")
    )
    whole = pages.where("original is null").withColumn("block", F.concat(F.lit(HTTP_HEAD), _chunked("html")))
    # A bare array column here would bring a filter that repeats the framing before the join.
    parts = whole.select(
        "page_id",
        "url",
        "digest",
        F.octet_length("block").alias("total"),
        F.ceil(F.length("block") / SEGMENT_CHARS).alias("last"),
        F.posexplode(_cut(F.col("block"), SEGMENT_CHARS)).alias("at", "part"),
    )
    cut, first = F.col("last") > 1, F.col("at") == 0
    part_id = F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(":"), F.col("at") + 1, F.lit(">"))
    response = parts.select(
        F.concat(
            F.when(first, "response").otherwise("continuation"),
            _headers(
                ("WARC-Record-ID", F.when(first, _record_id("page_id")).otherwise(part_id)),
                *((name, F.when(first, value)) for name, value in common),
                ("WARC-Segment-Origin-ID", F.when(~first, _record_id("page_id"))),
                ("WARC-Segment-Number", F.when(cut, F.col("at") + 1)),
                ("WARC-Segment-Total-Length", F.when(cut & (F.col("at") + 1 == F.col("last")), F.col("total"))),
                ("Content-Length", F.octet_length("part")),
            ),
            "part",
        ).alias("record")
    )
    return response.unionByName(revisit)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as a new archive folder."""
    rows = archive_records(pages).select(F.concat(F.lit(RECORD_START), "record", F.lit(LINE)).alias("value"))
    rows.write.option("lineSep", LINE).option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive folder: its headers, and ``block`` with as many bytes as it states."""
    rows = spark.read.option("lineSep", RECORD_START).text(folder).where("value != ''")
    end = F.instr("value", LINE + LINE)
    rows = rows.select(F.expr("left(value, instr(value, '\\r\\n\\r\\n') + 1)").alias("head"), F.substring("value", end + 4, F.length("value")).alias("rest"))
    header = lambda name: F.nullif(F.regexp_extract("head", rf"(?i)\n{name}: *([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(header(name), r"^<urn:page:(-?\d+)", 1).try_cast("bigint")
    return rows.select(
        F.regexp_extract("head", r"^\w+", 0).alias("record_type"),
        F.coalesce(page("WARC-Segment-Origin-ID"), page("WARC-Record-ID")).alias("page_id"),
        page("WARC-Refers-To").alias("refers_to"),
        header("WARC-Payload-Digest").alias("stated_digest"),
        header("WARC-Segment-Number").try_cast("int").alias("number"),
        header("WARC-Segment-Total-Length").try_cast("bigint").alias("total"),
        F.substring(F.encode("rest", "utf-8"), F.lit(1), header("Content-Length").try_cast("int")).alias("block"),
    )


def dechunk(body: bytes) -> bytes | None:
    """The payload of a body with chunked transfer framing; None if the framing is broken."""
    at, chunks = 0, []
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end > at else -1
        except ValueError:
            size = -1
        if size == 0:
            return b"".join(chunks)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        chunks.append(body[end + 2 : at])
        at += 2


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for parts, total in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            block = b"".join(p["block"] or b"" for p in parts)
            numbered = [p["number"] for p in parts] == list(range(1, len(parts) + 1))
            head, blank, body = block.partition(b"\r\n\r\n")
            if not (numbered and blank and total == len(block)):
                payloads.append(None)
            elif b"transfer-encoding: chunked" in head.lower():
                payloads.append(dechunk(body))
            else:
                payloads.append(body)
        column = pa.array(payloads, pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), column, column.is_valid()], ["page_id", "payload", "complete"])


def reassemble(records: DataFrame) -> DataFrame:
    """``page_id, payload, complete`` of the response records that ``read_records`` gives.

    Only segments are grouped, by the record that they continue. If a segment is missing or
    repeated, the total length is wrong or the framing is broken, the payload is NULL.
    """
    parts = F.struct(F.coalesce("number", F.lit(1)).alias("number"), "block")
    records = records.where("record_type in ('response', 'continuation')")
    single = records.where("number is null").select(
        "page_id", F.array(parts).alias("parts"), F.octet_length("block").cast("bigint").alias("total")
    )
    joined = (
        records.where("number is not null")
        .groupBy("page_id")
        .agg(F.sort_array(F.collect_list(parts)).alias("parts"), F.max("total").alias("total"))
    )
    return single.unionByName(joined).mapInArrow(_payloads, PAYLOAD)


def archived_pages(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every archived page.

    Length and digest are those of the payload that was put together; a revisit has those
    of the page it refers to. They are NULL where that payload is incomplete.
    """
    whole = payloads.select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    # Revisits look the digests up again, so these are kept and not the payloads.
    whole = stored(whole, "payload_digests")
    revisits = records.where("record_type = 'revisit'").select("page_id", "refers_to")
    found = whole.withColumnRenamed("page_id", "refers_to")
    return whole.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("bigint")}).unionByName(
        revisits.join(found, "refers_to", "left").withColumn("record_type", F.lit("revisit"))
    )
