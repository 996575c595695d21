"""Rule-based labels: candidate codes and keyword categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate labels of the report database for codes 1, 2 and 3.
CANDIDATE_LABELS = ("Ganjar Pranowo", "Prabowo Subianto", "Anies Baswedan")

# Candidate label given to every survey row.
SURVEY_CANDIDATE = "Ganjar Pranowo"

# Keyword rules in order: (case-sensitive substring, category).  The last matching rule wins.
# The spellings 'Deklarsi' and 'Kegitan' are part of the rule set as it is used.
CATEGORY_RULES = [
    ("Deklarsi", "Deklarasi"),
    ("Dukungan", "Deklarasi"),
    ("Sembako", "Kegitan Sosial"),
    ("Bazar", "Kegitan Sosial"),
    ("Adakan", "Aktivitas Relawan"),
    ("Senam", "Aktivitas Relawan"),
    ("Jalan Santai", "Aktivitas Relawan"),
    ("Dzikir", "Kegiatan Keagamaan"),
    ("Fun", "Aktivitas Relawan"),
    ("Futsal", "Aktivitas Relawan"),
    ("Pelatihan", "Pemberdayaan Masyarakat"),
    ("Doa", "Kegiatan Keagamaan"),
]

# Category of every approved report before the tag override, and the override for tag 7.
REPORT_CATEGORY = "Aktivitas Relawan"
DECLARATION_TAG = 7
DECLARATION_CATEGORY = "Deklarasi"

# Tags of reports that the report feed accepts, and the approved status text.
APPROVED_STATUS = "Diterima"
APPROVED_TAGS = (3, 4, 5, 6, 7, 10)


def decode_candidate(code: Column, labels=CANDIDATE_LABELS) -> Column:
    """Codes 1, 2, 3 to labels; every other value, null included, gives null."""
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(code == i, F.lit(label)) if expr is None else expr.when(code == i, F.lit(label))
    return expr


def classify_keywords(text: Column, rules=CATEGORY_RULES) -> Column:
    """Category of the last rule whose keyword occurs in ``text``; no match or null gives null.

    Written as a ``when`` chain in reverse rule order, so the first satisfied branch is the last rule.
    """
    expr = None
    for keyword, label in reversed(rules):
        cond = text.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def override_category(tag: Column, category: Column) -> Column:
    """'Deklarasi' for tag 7, else the incoming category (a null tag keeps it)."""
    return F.when(tag == DECLARATION_TAG, F.lit(DECLARATION_CATEGORY)).otherwise(category)


def is_approved(status: Column, tag: Column) -> Column:
    """Exact status text and an accepted tag; nulls fail."""
    return F.coalesce((status == APPROVED_STATUS) & tag.isin(*APPROVED_TAGS), F.lit(False))
