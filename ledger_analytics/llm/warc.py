"""Write web pages to WARC archives and read archives back.

Payloads travel in chunked HTTP framing.  A record longer than a segment is cut
into continuation records, which the reader groups by the record they continue,
orders by segment number and checks against the stated total length.  A page
whose payload another page already holds becomes a revisit of that page's record.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.llm.common import map_rows, written

SEGMENT_BYTES = 65_536
RECORDS_PER_FILE = 4_000
CHUNK_BYTES = 16_384
MIN_REVISIT_BYTES = 1_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
END = "\r\n\r\n"
FIELDS = ("WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To",
          "WARC-Segment-Number", "WARC-Segment-Origin-ID", "WARC-Segment-Total-Length")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part)
             for at in range(0, len(payload), size) if (part := payload[at:at + size])]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError when the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2:at])
        at += 2


def record(fields: dict, block: bytes) -> bytes:
    """One WARC record without the two line ends that follow it."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(name: str, url: str | None, date: str, digest: str, refers_to: str | None,
                 payload: bytes, segment: int) -> list[bytes]:
    """The record of a page and its continuations."""
    uri = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": name, "WARC-Date": date,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        return [record(fields | {
            "WARC-Refers-To": refers_to,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, HTTP_HEAD)]
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment:
        return [record(fields, block)]
    records = [record(fields | {"WARC-Segment-Number": 1}, block[:segment])]
    for number, at in enumerate(range(segment, len(block), segment), 2):
        records.append(record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": date,
            "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Total-Length": len(block) if at + segment >= len(block) else None}, block[at:at + segment]))
    return records


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "2026-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for every row of ``pages`` to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is the response and the others revisit it.  Null html is an empty
    payload; rows without an id are always responses.  Files hold a bounded
    number of records of bounded length.
    """
    html = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).cast("binary").alias("payload")
                        ).withColumn("digest", F.sha1("payload"))
    held = written(html.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("page_id").alias("n")).where("n > 1").drop("n"), "payload-holders")
    named = html.join(held, "digest", "left").select(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), "digest",
                 F.lit(">")).alias("name"), "url", "digest",
        F.when(F.col("page_id") < F.col("holder"),
               F.concat(F.lit("<urn:page:"), "holder", F.lit(":"), "digest", F.lit(">"))).alias("refers_to"), "payload")
    records = map_rows(named, "records array<binary>", lambda: lambda name, url, digest, refers_to, payload: (
        page_records(name, url, date, digest, refers_to, payload, segment_bytes),))
    # Spark's text writer puts out the bytes of a string as they are.
    records.select(F.explode("records").alias("record")).select(F.col("record").cast("string")).write.option("lineSep", END).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes):
    """The records of an archive as dicts of their FIELDS and ``block``."""
    file = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not end where its length says")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends within a record")
        yield {name: fields.get(name.lower()) for name in FIELDS} | {"block": block}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, type, target_uri, payload_digest, refers_to, payload) of the pages in archives.

    Continuations are put back together; a record whose parts are missing or do
    not add up to its total length stops the read with an error.  The payload of
    a revisit is null.
    """
    names = [name.lower().replace("-", "_") for name in FIELDS]

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row)
                    size += len(row["block"])
                    if size > 16_000_000:
                        yield to_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[name] for r in rows], pa.string()) for name in FIELDS]
            + [pa.array([r["block"] for r in rows], pa.binary())], [*names, "block"])

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(parse, ", ".join(f"{name} string" for name in names) + ", block binary")
    head = ["warc_type", "warc_record_id", "warc_target_uri", "warc_payload_digest", "warc_refers_to"]
    number = F.col("warc_segment_number").cast("int")
    whole = records.where("warc_segment_number is null").select(*head, F.array("block").alias("blocks"))
    parts = records.where("warc_segment_number is not null").groupBy(
        F.coalesce("warc_segment_origin_id", "warc_record_id").alias("origin")).agg(
        *[F.max(F.when(number == 1, F.col(name))).alias(name) for name in head],
        F.max(F.col("warc_segment_total_length").cast("long")).alias("total"),
        F.sort_array(F.collect_list(F.struct(number.alias("number"), "block"))).alias("parts"))

    def join(*row):
        *fields, total, parts = row
        # Equal rows written twice give every part as often.
        copies = sum(p["number"] == 1 for p in parts)
        once = parts[::max(copies, 1)]
        if [p["number"] for p in once] != list(range(1, len(once) + 1)) or sum(len(p["block"]) for p in once) != total:
            raise ValueError(f"the segments of {fields[1]} are not complete")
        return *fields, [b"".join(p["block"] for p in once)], copies

    text = ", ".join(f"{name} string" for name in head)
    joined = map_rows(parts.select(*head, "total", "parts"), f"{text}, blocks array<binary>, copies int",
                      lambda: join).select(*head, "blocks", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")

    def payload(kind, *row):
        body = row[-1][0].partition(b"\r\n\r\n")[2]
        return (kind, *row[:-1], None if kind == "revisit" else dechunked(body))

    return map_rows(whole.unionByName(joined), f"{text}, payload binary", lambda: payload).toDF(
        "type", "record_id", "target_uri", "payload_digest", "refers_to", "payload")
