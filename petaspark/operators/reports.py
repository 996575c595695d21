"""The report database query: approved reports with candidate label, volunteer and organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.functions.classify import REPORT_CATEGORY, decode_candidate, is_approved

# The same query in SQL, for DuckDB over the tables registered under their names.
APPROVED_REPORT_ROWS_SQL = """
SELECT l.id_laporan, l.id_laporan_tag, l.created_at, l.deskripsi,
       'Aktivitas Relawan' AS category, l.longitude, l.latitude, l.alamat, l.provinsi, l.kabkot,
       l.google_provinsi, l.google_kabkot,
       CASE WHEN l.id_capres = 1 THEN 'Ganjar Pranowo'
            WHEN l.id_capres = 2 THEN 'Prabowo Subianto'
            WHEN l.id_capres = 3 THEN 'Anies Baswedan' END AS candidate,
       vo.nama_organisasi AS organisation, vo.nama_lengkap AS person
FROM laporan l
LEFT JOIN (SELECT r.id_relawan, r.nama_lengkap, o.nama_organisasi
           FROM relawan r JOIN organisasi o ON r.id_organisasi = o.id_organisasi) vo
  ON l.id_relawan = vo.id_relawan
WHERE l.status_persetujuan = 'Diterima' AND l.id_laporan_tag IN (3, 4, 5, 6, 7, 10)
"""


def join_volunteer_org(relawan: DataFrame, organisasi: DataFrame) -> DataFrame:
    """Volunteers with a matching organisation: id_relawan, nama_lengkap, nama_organisasi."""
    r = relawan.select("id_relawan", "id_organisasi", "nama_lengkap")
    o = organisasi.select("id_organisasi", "nama_organisasi")
    return r.join(o, "id_organisasi", "inner").select("id_relawan", "nama_lengkap", "nama_organisasi")


def join_report_volunteer(laporan: DataFrame, volunteer_org: DataFrame) -> DataFrame:
    """Every report, with the volunteer's name and organisation only when both exist.

    One left join to the inner-joined pair, not two chained left joins: a volunteer without an
    organisation loses the name too.  A hot volunteer is split by adaptive skew-join handling.
    """
    return laporan.join(volunteer_org, "id_relawan", "left")


def filter_approved_tags(laporan: DataFrame) -> DataFrame:
    """Status exactly 'Diterima' and tag in 3, 4, 5, 6, 7, 10; pushed into the scan."""
    return laporan.where(is_approved(F.col("status_persetujuan"), F.col("id_laporan_tag")))


def approved_report_rows(laporan: DataFrame, relawan: DataFrame, organisasi: DataFrame) -> DataFrame:
    approved = filter_approved_tags(laporan)
    joined = join_report_volunteer(approved, join_volunteer_org(relawan, organisasi))
    return joined.select(
        "id_laporan", "id_laporan_tag", "created_at", "deskripsi",
        F.lit(REPORT_CATEGORY).alias("category"),
        "longitude", "latitude", "alamat", "provinsi", "kabkot", "google_provinsi", "google_kabkot",
        decode_candidate(F.col("id_capres")).alias("candidate"),
        F.col("nama_organisasi").alias("organisation"),
        F.col("nama_lengkap").alias("person"),
    )
