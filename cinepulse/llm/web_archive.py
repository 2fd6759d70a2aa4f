"""A content-addressed archive of web pages that holds every payload once.

A WARC record is a header block and a payload.  The archive keeps them apart:
``payloads`` has each distinct payload under its SHA-256, ``records`` the exact
header block of every record with the address of its payload.  Joining the two
restores the original records, and checks each payload against its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import run_folder

#: Payloads of fewer bytes are not worth a reference to another record.
LEAST_REVISIT_BYTES = 0
LINE_END = "\r\n"
#: What separates the records of a WARC file.
RECORD_END = LINE_END * 2


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, the form in which web archives state digests.

    Five hexadecimal digits make four of base 32, whose letters differ from
    those of RFC 4648 only in where the alphabet begins.
    """
    groups = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column, url: Column) -> Column:
    """A URN that stays the same whenever the same page is archived."""
    digits = F.md5(F.concat_ws("\n", page_id.cast("string"), url))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def _lines(*fields: tuple[str, str | Column]) -> Column:
    """Header lines, without those whose value is NULL."""
    return F.concat_ws(LINE_END, *(F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields))


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES,
                  captured: Column | None = None) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new folder ``path``, one record per row.

    The payload is the page's HTML in UTF-8, empty if NULL.  Of records with
    equal payloads the one with the smallest ``page_id`` is the response, the
    others revisit it; payloads under ``least_revisit_bytes`` are responses
    always.  Rows that repeat the smallest id are responses too.  ``captured``
    is when the pages were fetched, by default now.  Other columns are left out;
    an empty table gives an empty archive.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    addressed = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"),
        (F.current_timestamp() if captured is None else captured).alias("captured"),
    ).withColumn("address", F.unhex(F.sha2("payload", 256)))
    # copies of a payload are reduced to one before the shuffle, however many there are
    first = F.min_by(F.struct("payload", "page_id", "url"), F.struct("page_id", "url"))
    contents = (addressed.groupBy("address").agg(first.alias("first"))
                .select("address", F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url"),
                        F.sha1("first.payload").alias("digest"), F.col("first.payload").alias("payload"))
                .withColumn("digest", base32(F.col("digest")))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    contents.write.parquet(f"{path}/payloads")

    stored = pages.sparkSession.read.schema(contents.schema).parquet(f"{path}/payloads").drop("payload")
    revisit = (F.col("payload_bytes") >= least_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(_lines(("HTTP/1.1 200 OK" + LINE_END + "Content-Type", "text/html; charset=utf-8"),
                           ("Content-Length", F.col("payload_bytes").cast("string"))), F.lit(RECORD_END))
    content_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    date = F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(F.lit("WARC/1.1" + LINE_END), _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), record_id(F.col("page_id"), F.col("url")), F.lit(">"))),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), record_id(F.col("first_id"), F.col("first_url")), F.lit(">")))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", content_bytes.cast("string"))), F.lit(RECORD_END), http)
    (addressed.select("page_id", "url", "captured", "address").join(stored, "address")
     .select("page_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
             F.when(revisit, F.col("first_id")).alias("refers_to"), "address", header.alias("header"))
     .write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive at ``path`` with its whole payload.

    Columns: ``page_id``, ``record_type`` (response or revisit), ``refers_to``
    (the ``page_id`` of the response that a revisit repeats), ``header`` (the
    exact text before the payload), ``payload``, ``payload_bytes`` and
    ``payload_digest``.  Length and digest come from the stored bytes; a payload
    that does not have its address as SHA-256 stops the read.  Only what is
    selected is joined, so payloads stay where they are if they aren't asked for.
    """
    verified = F.when(F.unhex(F.sha2("payload", 256)) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address"))))
    payloads = (spark.read.parquet(f"{path}/payloads").select("address", verified.alias("payload"))
                .withColumn("payload_digest", F.sha1("payload"))
                .withColumn("payload_digest", base32(F.col("payload_digest")))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    return (spark.read.parquet(f"{path}/records").join(payloads, "address")
            .select("page_id", "record_type", "refers_to", "header", "payload", "payload_bytes", "payload_digest"))


def export_warc(spark: SparkSession, archive: str, path: str) -> None:
    """Write the archive as gzipped WARC files in a new folder ``path``, revisits without their payload."""
    payload = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    (read_archive(spark, archive).select(F.concat("header", payload.cast("string")).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then describe each record as read back from the archive."""
    path = run_folder(spark, "web-archive")
    write_archive(load_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
