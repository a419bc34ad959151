"""WARC archives of web pages, and one ordered index over all of their captures.

Spark's text writer stores the records, so archives land on any file system that
Spark reaches. Each archive yields a run of captures sorted by URL key and time.
Runs are cut at common borders, and each range merges its runs with a loser tree:
every URL's captures come out in order, and the ranges follow one another.
"""

from __future__ import annotations

import gzip
import hashlib
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.blocks import small_batches

LEAST_REVISITED = 100
PAGES_PER_ARCHIVE = 5_000
NO_TIME = "1970-01-01T00:00:00Z"


def url_key(url: Column) -> Column:
    """A sortable URL: lower-case host with its labels turned round, then path and query."""
    host = F.lower(F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.lit("")))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", time_col: str | None = None) -> None:
    """Writes one WARC record for each row to gzip files in ``folder``.

    Of records with equal payloads of ``LEAST_REVISITED`` bytes or more, that with
    the smallest id is a response and the others revisit it. Null pages are empty.
    Control characters in URLs are left out. Without ``time_col`` captures are dated ``NO_TIME``.
    """
    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    when = F.date_format(F.col(f"`{time_col}`"), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(NO_TIME)
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.regexp_replace(text(url_col), r"[\x00-\x1F\x7F]", "").alias("url"),
                        text(html_col).alias("html"), F.coalesce(when, F.lit(NO_TIME)).alias("time")).withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    first = rows.where(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")))
    revisit, name = F.col("refers_to").isNotNull(), lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name("refers_to"), F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Date: "), F.col("time"), F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body)
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(folder))


def read_records(archive: BinaryIO):
    """Offset, header fields and block of each record of an uncompressed archive, read one at a time."""
    at = 0
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        size, fields = len(line), {}
        while (line := archive.readline()) != b"\r\n":
            if not line:
                raise ValueError(f"the record at byte {at} is cut off")
            size += len(line)
            name, _, value = line.decode().rstrip("\r\n").partition(":")
            fields[name] = value.strip()
        length = int(fields["Content-Length"])
        block = archive.read(length + 4)
        if len(block) < length + 4:
            raise ValueError(f"the record at byte {at} is cut off")
        yield at, fields, block[:length]
        at += size + 2 + length + 4


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a step replays one path only."""

    def __init__(self, runs: list[list]):
        self.runs, self.at, self.k = runs, [0] * len(runs), max(len(runs), 1)
        self.losers = [-1] * self.k
        winners = [-1] * self.k + [*range(len(runs)), *[-1] * (self.k - len(runs))]
        for node in range(self.k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if self.k > 1 else winners[-1]

    def _before(self, a: int, b: int) -> bool:
        if a < 0 or self.at[a] >= len(self.runs[a]):
            return False
        return b < 0 or self.at[b] >= len(self.runs[b]) or (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def __iter__(self):
        while self.winner >= 0 and self.at[self.winner] < len(self.runs[self.winner]):
            best = self.winner
            yield self.runs[best][self.at[best]]
            self.at[best] += 1
            node = (best + self.k) // 2
            while node:
                if self._before(self.losers[node], best):
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.winner = best


CAPTURE = "url_key string, time string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long"


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record in the archives of ``folder``, ordered by URL key, time and page id over all partitions.

    Digests and sizes of responses are taken from their payloads anew, those of
    revisits from their headers. An empty folder has no captures.
    """
    small_batches(spark)
    names = [c.split()[0] for c in CAPTURE.split(", ")]
    page = lambda field: int(field[10:-1]) if field and field != "<urn:page:>" else None

    def runs(batches):
        for batch in batches:
            for path, packed in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                found = []
                for offset, fields, block in read_records(gzip.open(pa.BufferReader(packed.as_buffer()))):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(head.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                    found.append((fields["WARC-Target-URI"], fields["WARC-Date"], page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To")), path.rpartition("/")[2], offset))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _types(), strict=True)], names)

    def _types():
        return [pa.int64() if c.endswith("long") else pa.string() for c in CAPTURE.split(", ")]

    def merge(batches):
        held: dict[str, list] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key = (row[0], row[1], row[2] is not None, row[2] or 0, row[8])
                held.setdefault(row[7], []).append((key, row))
        merged = [row for _, row in LoserTree([held[k] for k in sorted(held)])]
        for i in range(0, len(merged), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*merged[i : i + 1000]), _types(), strict=True)], names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    order = ["url_key", "time", "page_id"]
    # sorted before they are dealt to ranges: what each range gets from an archive is a sorted run
    captures = archives.mapInArrow(runs, CAPTURE).withColumn("url_key", url_key(F.col("url_key"))).sortWithinPartitions("archive", *order, "offset")
    return captures.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).mapInArrow(merge, CAPTURE)
