"""Derive metadata and plain-text records from WARC responses.

Each response gives two records that refer to it (WARC/1.1): a ``metadata`` record
with the source's status, headers in their order and payload digest, and a ``conversion`` record with
the plain text of its page. Record ids are name-based, so a task that runs again
gives the same ids. ``write_warc`` stores records as WARC files.

A null page counts as empty and gives an empty conversion. Null headers are left
out. Responses that repeat give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<(?:!--|(?:script|style|noscript|template|head)\b)", re.I)
BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre)\b", re.I)
TAG = re.compile(r"<[/!?a-zA-Z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
FIELDS = "record_id string, type string, refers_to string, target_uri string, date string, content_type string, block_digest string, block string, record string"


def visible(page: str) -> str:
    """The page without comments, scripts and other parts that browsers don't show.
    A part that is never closed stays. One pass: once a kind of part has no end left,
    it is not looked for again."""
    kept, at, endless = [], 0, set()
    for mark in HIDDEN.finditer(page):
        kind = mark[0][1:].lower()
        if mark.start() < at or kind in endless:
            continue
        end = re.compile("-->" if kind == "!--" else rf"</{kind}\s*>", re.I).search(page, mark.end())
        if end is None:
            endless.add(kind)
            continue
        kept.append(page[at : mark.start()])
        at = end.end()
    return " ".join([*kept, page[at:]])


def plain_text(page: str) -> str:
    """The readable text of an HTML page, a line for each block."""
    page = TAG.sub(lambda tag: "\n" if BREAK.match(tag[0]) else "", visible(page))
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(page))).strip()


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def one_line(value: str) -> str:
    return " ".join(value.split())


def record(kind: str, source: dict, content_type: str, block: str) -> dict:
    """A WARC record that refers to its source response."""
    data = block.encode("utf-8", "replace")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{source['record_id']} {kind}")
    row = {"record_id": f"<urn:uuid:{name}>", "type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"], "date": source["date"], "content_type": content_type, "block_digest": digest(data), "block": block}
    fields = [("WARC-Type", kind), ("WARC-Record-ID", row["record_id"]), ("WARC-Refers-To", source["record_id"]), ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["date"]), ("WARC-Block-Digest", row["block_digest"]), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    head = "".join(f"{k}: {one_line(v)}\r\n" for k, v in fields if v is not None)
    return row | {"record": f"WARC/1.1\r\n{head}\r\n{block}"}


def derive(responses: DataFrame) -> DataFrame:
    """The metadata and the conversion record of each response.

    responses has record_id, target_uri, date, status (the HTTP status line),
    headers (an array of name and value, in which names may repeat), payload_digest
    (as the source record states it; if null, that of the body) and body. ``record``
    is the record as it stands in a WARC file, without the two line ends after it.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                out = []
                for source in batch.slice(low, 200).to_pylist():
                    body = source["body"] or ""
                    headers = [(f"http-header-{h['name'].lower()}", h["value"]) for h in source["headers"] or () if h and h["name"]]
                    payload = source["payload_digest"] or digest(body.encode("utf-8", "replace"))
                    facts = [("http-status", source["status"]), *headers, ("payload-digest", payload)]
                    out.append(record("metadata", source, "application/warc-fields", "".join(f"{k}: {one_line(v)}\r\n" for k, v in facts if v is not None)))
                    out.append(record("conversion", source, "text/plain; charset=utf-8", plain_text(body)))
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([(f.split()[0], pa.string()) for f in FIELDS.split(", ")])
    columns = ["record_id", "target_uri", "date", "status", "headers", "payload_digest", "body"]
    return responses.select(columns).mapInArrow(build, FIELDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one for each partition."""
    end = "\r\n\r\n"
    records.select(F.col("record").alias("value")).write.option("lineSep", end).option("compression", "gzip").text(path)
