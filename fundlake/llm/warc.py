"""WARC archives of web pages: written as whole-file gzip streams, then normalised for random access.

Spark's text writer compresses a task's records as one stream, which nothing can enter in the middle.
`normalise_archives` inflates each such file once, from end to end, writes every record again as a gzip member
of its own, and puts an index of the members' offsets beside the file. `read_archives` follows that index.
Files are opened through Arrow, by the address that Spark gives them.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.storage import materialize
from fundlake.session import run_folder

END = "\r\n"
PIECE = 1 << 20
INDEX = ".index.json"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "archive string, n_records long"
RECORDS = ("archive string, offset long, length long, record_type string, record_id string, refers_to string, "
           "target_uri string, digest string, payload_length long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of the bytes, as the 32 upper-case letters and digits that archives use."""
    digits = F.sha1(payload.cast("binary"))
    fives = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(**fields: Column | str) -> Column:
    """Header lines; those that are null are left out."""
    return F.concat_ws(END, *[
        F.concat(F.lit(name.replace("_", "-") + ": "), F.lit(value) if isinstance(value, str) else value) for name, value in fields.items()])


def archive_records(pages: DataFrame, least: int = 0) -> DataFrame:
    """(record): the text of one WARC record for each row of `pages` (page_id, url, html), without its closing lines.

    Of pages with equal html of at least `least` bytes, that with the smallest page_id is a response. The others
    revisit it: they name it and keep only their headers. A repeated row stays what it is, a page without
    page_id is a response, and null html is empty.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]+", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("size", F.octet_length("html"))
    # Only a payload that occurs under two ids has a row here, so the join adds nothing to the others.
    first = rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where(
        "first_id < last_id").select("digest", "first_id")
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False)))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    again = F.col("again")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _headers(
        Content_Type="text/html; charset=utf-8", Content_Length=F.col("size").cast("string")), F.lit(END * 2))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    headers = _headers(
        WARC_Type=F.when(again, "revisit").otherwise("response"), WARC_Record_ID=name(F.col("page_id")),
        WARC_Date=F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"), WARC_Refers_To=F.when(again, name(F.col("first_id"))),
        WARC_Profile=F.when(again, PROFILE), Content_Type="application/http; msgtype=response",
        Content_Length=F.octet_length(block).cast("string"))
    return rows.select(F.concat(F.lit(f"WARC/1.1{END}"), headers, F.lit(END * 2), block).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as archives below `folder`, one gzip stream for each task."""
    records.write.option("compression", "gzip").option("lineSep", END * 2).text(folder)


def _store(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop address such as file:/a or s3a://bucket/a."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", address).replace("s3a://", "s3://", 1))


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; the first line stands under an empty name."""
    found = {"": stream.readline().decode().strip()}
    while line := stream.readline().decode().strip():
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _normalise(target: str):
    """Rewrite each archive named in a column `path` with one gzip member for each record, and index the members."""

    def rewrite(source: str, archive: str) -> int:
        (store, path), (into, place) = _store(source), _store(archive)
        into.create_dir(place.rpartition("/")[0], recursive=True)
        offset = n = 0
        with (store.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), PIECE) as whole,
              into.open_output_stream(place, compression=None) as out, into.open_output_stream(place + INDEX, compression=None) as index):
            while (header := _header(whole))[""]:
                if not header[""].startswith("WARC/"):
                    raise ValueError(f"{source}: record {n} does not begin with a version line")
                member, start = zlib.compressobj(wbits=31), offset
                lines = [header.pop(""), *(f"{name}: {value}" for name, value in header.items())]
                offset += out.write(member.compress((END.join(lines) + END * 2).encode()))
                left = int(header["content-length"])
                while left:
                    if not (piece := whole.read(min(left, PIECE))):
                        raise ValueError(f"{source}: record {n} ends early")
                    left -= len(piece)
                    offset += out.write(member.compress(piece))
                offset += out.write(member.compress(whole.read(len(END * 2))) + member.flush())
                entry = {"offset": start, "length": offset - start, "record_id": header.get("warc-record-id")}
                index.write((json.dumps(entry) + "\n").encode())
                n += 1
        return n

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for source in files["path"]:
                # The attempt's number keeps a repeated task from writing over the files of another.
                archive = f"{target}/{source.rpartition('/')[2].partition('.')[0]}-{TaskContext.get().taskAttemptId()}.warc.gz"
                yield pd.DataFrame({"archive": [archive], "n_records": [rewrite(source, archive)]})

    return walk


def normalise_archives(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """(archive, n_records) of the archives below `folder`, written again below `target` for random access.

    Memory holds a piece of a record at a time, however large archive and record are. Only files that the
    returned table names are whole: a lost task's may stay behind unnamed.
    """
    files = spark.read.format("binaryFile").load(folder).select("path")
    return materialize(files.mapInPandas(_normalise(target), ARCHIVES), "archives")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each archive, found by its index."""
    columns = [x.split(" ")[0] for x in RECORDS.split(", ")]
    for archives in batches:
        for archive in archives["archive"]:
            store, path = _store(archive)
            found, size = [], 0
            with (store.open_input_file(path) as file, store.open_input_stream(path + INDEX, compression=None) as index,
                  io.BufferedReader(file, PIECE) as data):
                for line in io.BufferedReader(index):
                    entry = json.loads(line)
                    data.seek(entry["offset"])
                    record = io.BytesIO(gzip.decompress(data.read(entry["length"])))
                    header = _header(record)
                    end = record.tell() + int(header["content-length"])
                    http = _header(record)
                    kind = header["warc-type"]
                    payload = record.read(end - record.tell()) if kind == "response" else None
                    found.append((archive, entry["offset"], entry["length"], kind, header["warc-record-id"], header.get("warc-refers-to"),
                                  header.get("warc-target-uri"), header["warc-payload-digest"].partition(":")[2], int(http["content-length"]), payload))
                    size += len(payload or b"")
                    if size > 16 * PIECE:
                        yield pd.DataFrame(found, columns=columns)
                        found, size = [], 0
            if found:
                yield pd.DataFrame(found, columns=columns)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised `archives` (archive, n_records), with its place in the file; a revisit has no payload."""
    return archives.repartition(max(1, archives.count())).mapInPandas(_read, RECORDS)


def archive_pages(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write `pages` to archives in the shared folder, normalise them, and return the records read back."""
    spark = pages.sparkSession
    folder = run_folder(spark, "warc")
    write_archives(archive_records(pages, least), f"{folder}/streams")
    return read_archives(normalise_archives(spark, f"{folder}/streams", f"{folder}/archives"))
