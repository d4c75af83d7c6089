"""WARC archives of web pages: a deterministic sharded writer, and a reader.

Records are sorted by page id and cut into shards by ranges of ids that hold
about the same amount of payload.  Each shard is written by one task into files
that roll over at a compressed size, every record as a gzip member of its own.
The same pages give the same bytes in the same files, whatever the cluster.

Tasks write under temporary names.  Only the files that successful tasks report
are renamed, and the manifest is written last, so a lost executor or a repeated
task leaves no trace in the archive.  A payload that occurs again is stored once;
the other records revisit it."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 64 << 20       # payload before compression
FILE_BYTES = 64 << 20        # compressed; the record that reaches it is the last
MAX_RANGES = 1 << 14
MIN_REVISIT_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"
READ_BYTES = 1 << 20
_MANIFEST = "shard long, part long, temporary string, name string, records long, bytes long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _files(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def record_id(page_id: int | None) -> str:
    """A version 8 UUID that holds the page id; null ids have one of their own."""
    value = (page_id or 0) % 2**64
    bits = (page_id is None) << 80 | 8 << 76 | (value >> 62) << 64 | 2 << 62 | value % 2**62
    return f"<urn:uuid:{uuid.UUID(int=bits)}>"


def page_of(identifier: str) -> int | None:
    """The page id inside a record id."""
    bits = uuid.UUID(identifier[10:-1]).int
    value = (bits >> 64 & 3) << 62 | bits % 2**62
    return None if bits >> 80 else value - 2**64 * (value >= 2**63)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record with fresh headers and digests; a revisit has no payload.

    Control characters and white space in the URL are percent-encoded, and a
    null URL has no header."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", DATE),
              ("WARC-Payload-Digest", _digest(payload))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", _PROFILE)]
    fields += [("WARC-Block-Digest", _digest(block)), ("Content-Type", "application/http;msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write_shards(folder: str, file_bytes: int, level: int):
    """A function that writes sorted records and reports its files."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        current, out, shard, part, note = None, None, None, 0, (None, None)

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([current])

        for batch in source:
            for row in zip(*(batch.column(c) for c in ("shard", "id", "payload", "url", "refers_to")), strict=True):
                number, page, payload, url, refers = (x.as_py() for x in row)
                if payload is None:   # says what the record after it refers to
                    note = (page, refers)
                    continue
                if out and number != shard:
                    yield close()
                    out = None
                if number != shard:
                    shard, part = number, 0
                if out is None:
                    name = f"pages-{number:06d}-{part:05d}.warc.gz"
                    current = {"shard": number, "part": part, "temporary": f"_writing/{uuid.uuid4().hex}-{name}",
                               "name": name, "records": 0, "bytes": 0}
                    out = files.open_output_stream(f"{root}/{current['temporary']}", compression=None)
                packer = zlib.compressobj(level, wbits=31)
                data = warc_record(page, url, payload, note[1] if note[0] == page else None)
                data = packer.compress(data) + packer.flush()
                out.write(data)
                current["records"] += 1
                current["bytes"] += len(data)
                if current["bytes"] >= file_bytes:
                    yield close()
                    out, part = None, part + 1
        if out:
            yield close()

    return batches


def _shards(pages: DataFrame, size: Column, shard_bytes: int) -> tuple[DataFrame, Column, int]:
    """Ranges of ids with their shard, the range of a row, and the number of shards.

    Ids are counted in ranges of equal width.  A range that is too large for a shard and
    holds a good part of all bytes, as with one id far from the others, is divided again."""
    low, high = pages.agg(F.min("id"), F.max("id")).first()
    total = pages.agg(F.sum(size)).first()[0] or 0
    large = max(shard_bytes, total / 100)       # so fewer than a hundred ranges are divided at each depth
    place, spans = F.lit(-1).cast("long"), 0

    def divide(low: int, high: int) -> list[tuple[int, int]]:
        """Numbers and bytes of the ranges from ``low`` to ``high``, in order."""
        nonlocal place, spans
        width, first = -(-(high - low + 1) // MAX_RANGES), spans * MAX_RANGES
        spans += 1
        number = F.lit(first) + F.call_function("div", F.col("id") - F.lit(low), F.lit(width))
        inside = F.col("id").between(low, high)
        place = F.when(inside, number).otherwise(place)
        # At most MAX_RANGES rows, whatever the number of pages.
        found = pages.filter(inside).groupBy(number.alias("range")).agg(F.sum(size).alias("bytes")).orderBy("range").collect()
        ranges = []
        for r in found:
            begin = low + (r["range"] - first) * width
            ranges += (divide(begin, min(high, begin + width - 1)) if r["bytes"] > large and width > 1
                       else [(r["range"], r["bytes"])])
        return ranges

    filled, rows = pages.filter("id is null").agg(F.coalesce(F.sum(size), F.lit(0))).first()[0], [(-1, 0)]
    for number, held in divide(low, high) if low is not None else []:
        rows.append((number, filled // shard_bytes))
        filled += held
    return (pages.sparkSession.createDataFrame(rows, "range long, shard long"), place,
            len({shard for _, shard in rows}))


def _one_file_a_task(manifest: DataFrame) -> DataFrame:
    """Deal the names of files, a small table, to as many tasks as there are files."""
    return manifest.repartitionByRange(max(1, manifest.count()), "name")


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  *, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, level: int = 4) -> DataFrame:
    """Write ``pages`` to ``folder``, which must be new and shared, and return the manifest.

    Text payloads are stored in UTF-8, null ones as empty.  Of equal payloads
    of at least 1000 bytes the page with the largest id holds the content, and
    rows with other ids revisit it.  A page with a null id comes first and is
    always stored.  An empty table gives an empty manifest."""
    spark = pages.sparkSession
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary")).alias("payload"))
    size = F.octet_length("payload")
    ranges, place, shards = _shards(rows, size + 600, shard_bytes)
    files, root = _files(folder)
    files.create_dir(f"{root}/_writing", recursive=True)
    prints = (rows.filter((size >= MIN_REVISIT_BYTES) & F.col("id").isNotNull())
              .select("id", F.sha2("payload", 256).alias("print")))
    holders = (prints.groupBy("print").agg(F.max("id").alias("refers_to"), F.min("id").alias("least"))
               .filter("least < refers_to").select("print", "refers_to"))
    # What a revisit refers to travels as a small row that sorts before its record.
    notes = (prints.join(holders, "print").filter("id < refers_to")
             .select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
                     "refers_to"))
    records = (rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)
               .withColumn("range", place).join(F.broadcast(ranges), "range")
               .repartition(max(1, shards), "shard")
               .sortWithinPartitions("shard", "id", F.col("payload").isNotNull(), "url"))
    written = (records.select("shard", "id", "url", "payload", "refers_to")
               .mapInArrow(_write_shards(folder, file_bytes, level), _MANIFEST))
    reported = f"{folder}/_writing/reported"
    written.write.parquet(reported)

    def publish(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        for batch in source:
            for row in batch.to_pylist():
                # A repeated task finds the file already in place.
                if files.get_file_info(f"{root}/{row['temporary']}").type != pyarrow.fs.FileType.NotFound:
                    files.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    manifest = f"{folder}/manifest"
    (_one_file_a_task(spark.read.schema(written.schema).parquet(reported))
     .mapInArrow(publish, _MANIFEST).drop("temporary").write.parquet(manifest))
    files.delete_dir(f"{root}/_writing")
    return spark.read.parquet(manifest)


def _members(stream) -> Iterator[bytes]:
    """Gzip members of a stream, one after the other."""
    rest, unpacker, parts = b"", zlib.decompressobj(31), []
    while data := rest or stream.read(READ_BYTES):
        parts.append(unpacker.decompress(data))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> dict:
    """Fields of one record; digests are checked against the content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"]
    revisit = fields["WARC-Type"] == "revisit"
    if _digest(block) != fields["WARC-Block-Digest"] or not revisit and _digest(payload) != digest:
        raise ValueError(f"wrong digest in {fields['WARC-Record-ID']}")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base64.b32decode(digest[5:]).hex(),
            "refers_to": page_of(fields["WARC-Refers-To"]) if revisit else None,
            "payload": None if revisit else payload}


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of all files in the archive's manifest.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full
    payload, of revisits too; the payload itself is null there."""
    columns = ["page_id long", "url string", "record_type string", "payload_bytes long", "payload_digest string",
               "refers_to long", *(["payload binary"] if with_payload else [])]
    names = [c.split()[0] for c in columns]
    schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                        for n, c in zip(names, columns, strict=True)])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        for batch in source:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        row = parse_record(member)
                        rows.append({n: row[n] for n in names})
                        held += len(member) if with_payload else 200
                        if held >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    manifest = spark.read.parquet(f"{folder}/manifest").select("name")
    return _one_file_a_task(manifest).mapInArrow(batches, ", ".join(columns))
