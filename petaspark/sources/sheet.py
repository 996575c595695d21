"""The hand-kept activity sheet from CSV exports, with every cell kept as text."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sheet headers and the column names the engine uses for them.
SHEET_HEADERS = [
    ("Index", "idx"), ("Tanggal", "tanggal"), ("Provinsi", "provinsi"), ("Kab/Kota", "kab_kota"),
    ("Capres-Cawapres", "capres_cawapres"), ("Kegiatan", "kegiatan"), ("Isu", "isu"),
    ("Nama Tokoh", "nama_tokoh"), ("Posisi", "posisi"), ("Nama Organisasi", "nama_organisasi"),
    ("Kategori", "kategori"), ("Scope", "scope"), ("Nama Media", "nama_media"),
    ("Jenis Media", "jenis_media"), ("Alamat 1", "alamat_1"), ("Alamat 2", "alamat_2"),
    ("Alamat 3", "alamat_3"), ("Link/sumber", "link_sumber"), ("Koordinat 1", "koordinat_1"),
    ("Sumber Data", "sumber_data"),
]


#: Rows that leave a task together.
ROWS_AT_ONCE = 5000


def sheet_records(body: str) -> Iterator[list[str | None]]:
    """``row_no`` and the sheet's columns of each record of a CSV text that isn't blank; the first one holds the headers."""
    csv.field_size_limit(sys.maxsize)
    records = csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
    headers = next(records, [])
    places = [headers.index(header) if header in headers else None for header, _ in SHEET_HEADERS]
    for row_no, record in enumerate(records, 1):
        if any(record):
            yield [row_no, *(record[k] or None if k is not None and k < len(record) else None for k in places)]


def parse_sheet_exports(files: DataFrame) -> DataFrame:
    """``file_path, row_no`` and the sheet's columns as text, from ``files(file_path, body)`` with CSV exports.

    ``row_no`` is the record's place in its file, the header being 0; blank records have no row.  It depends on the file
    alone, however the work is split.  Columns are found by their headers, absent ones and empty fields are null, and null
    texts have no rows.  A task holds one file's text at a time.
    """
    names = ["file_path", "row_no", *(name for _, name in SHEET_HEADERS)]
    kinds = [pa.int64() if name == "row_no" else pa.string() for name in names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, body in zip(batch.column(0), batch.column(1)):
                rows = sheet_records(body.as_py() or "")
                while block := [[path.as_py(), *row] for row in islice(rows, ROWS_AT_ONCE)]:
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*block), kinds)], names)

    return files.select("file_path", "body").mapInArrow(read, ", ".join(f"{n} {'long' if n == 'row_no' else 'string'}" for n in names))


def as_sheet_rows(records: DataFrame) -> DataFrame:
    """Records with a ``sheet_row`` of their own, as the sheet feed takes them: a hash of the file in the upper bits, then ``row_no``."""
    file_number = F.pmod(F.xxhash64("file_path"), F.lit(2 ** 31)) * F.lit(2 ** 32)
    return records.select((file_number + F.col("row_no")).alias("sheet_row"), *(name for _, name in SHEET_HEADERS))


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the CSV sheet exports at ``path``, ready for the sheet feed."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file_path"), F.col("value").alias("body"))
    return as_sheet_rows(parse_sheet_exports(files))
