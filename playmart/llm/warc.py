"""WARC archives that are read through an index of their records.

Each task writes one archive and an index row for every record: file, offset,
length, URL and digest. Readers select from the index first. They sort the
selected records by file and offset, join neighbouring ranges into one read, and
open nothing else.

Of pages with equal content the one with the smallest identifier becomes a
response record; the others become revisit records that refer to it and repeat
only the HTTP header, which states the full content's length. A missing page
counts as empty. A missing URL leaves the target out of the record. Rows that
share both identifier and content are all responses. Only the identifier, URL
and content columns are used.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrow import slices
from playmart.llm.storage import new_file, open_file

INDEX = "id long, file string, offset long, length long, url string, payload_digest string, record_type string, refers_to long"
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str = DATE) -> bytes:
    """One record, compressed on its own so that it can be read by its range."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_name(key)),
        ("WARC-Date", date),
        # A line break would end the field.
        ("WARC-Target-URI", None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", record_name(refers_to) if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def _key(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(data: bytes) -> dict:
    """Fields of a record, with its content (None for a revisit) and the full content's length."""
    plain = gzip.decompress(data)
    head, _, rest = plain.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "id": _key(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _key(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def _with_first(pages: DataFrame, id_col: str, url_col: str, html_col: str, folder: str) -> DataFrame:
    """Pages with the identifier of the first page of equal content, and whether they are that page."""
    content = F.coalesce(pages[html_col].cast("binary"), F.lit(b""))
    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].alias("url"), content.alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("html", 256)))
    # Only digests travel to find the first page; they are combined in each task before.
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    first.where("n > 1").select("digest", "first_id").write.parquet(f"{folder}/repeated")
    repeated = pages.sparkSession.read.parquet(f"{folder}/repeated")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("id"))
    return rows.join(repeated, "digest", "left").select("id", "url", "html", "first_id", revisit.alias("revisit"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write all pages as records below ``folder``; returns the index, which is stored in ``folder`` too."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = stream = None
        offset = 0
        for batch in slices(batches, "html"):
            if stream is None:
                name, stream = new_file(f"{folder}/archives", f"part-{TaskContext.get().partitionId():06d}")
            rows = []
            for x in batch.to_pylist():
                digest, revisit = payload_digest(x["html"]), bool(x["revisit"])
                refers_to = x["first_id"] if revisit else None
                data = record(x["id"], x["url"], x["html"], digest, refers_to, revisit)
                stream.write(data)
                rows.append((x["id"], name, offset, len(data), x["url"], digest, "revisit" if revisit else "response", refers_to))
                offset += len(data)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
            arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in INDEX.split(", ")])
        if stream is not None:
            stream.close()

    _with_first(pages, id_col, url_col, html_col, folder).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def ranges(rows: list[dict], gap: int, most: int) -> Iterator[list[dict]]:
    """Runs of records, sorted by offset, that one read of up to ``most`` bytes fetches."""
    run: list[dict] = []
    for x in rows:
        if run and (x["file"] != run[-1]["file"] or x["offset"] - run[-1]["offset"] - run[-1]["length"] > gap or x["offset"] + x["length"] - run[0]["offset"] > most):
            yield run
            run = []
        run.append(x)
    if run:
        yield run


def read_records(selected: DataFrame, gap: int = 64 << 10, most: int = 4 << 20, block: int = 16 << 20) -> DataFrame:
    """The records that rows of the index name: id, url, payload_bytes, payload_digest, record_type, refers_to and payload.

    Ranges less than ``gap`` bytes apart are read together, up to ``most`` bytes
    at a time. ``block`` is the stretch of a file that one task reads in order.
    """
    schema = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    kinds = pa.schema(
        [("id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for run in ranges(batch.to_pylist(), gap, most):
                if run[0]["file"] != name:
                    if file is not None:
                        file.close()
                    name, file = run[0]["file"], open_file(run[0]["file"])
                start = run[0]["offset"]
                file.seek(start)
                data = file.read(run[-1]["offset"] + run[-1]["length"] - start)
                parsed = [parse(data[x["offset"] - start : x["offset"] - start + x["length"]]) for x in run]
                yield pa.RecordBatch.from_pylist(parsed, kinds)
        if file is not None:
            file.close()

    stretch = F.floor(F.col("offset") / block)
    # The index is small and the records are not, so the number of tasks follows their bytes.
    size = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(selected.sparkSession.sparkContext.defaultParallelism, -(-size // block))
    places = selected.select("file", "offset", "length").repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, schema)
