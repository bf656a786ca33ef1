"""Free text typed by officers: charges, ZIP codes, damaged property,
narratives.

Text rules (normalisation, categories, whole-word matching) are built-in
Spark expressions from ``crashkit.functions.text``. Counts that need both a
row count and a distinct count are computed in two map-side combined steps
(per group and key, then per group) instead of a distinct aggregate, and
long texts are reduced to small match flags before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.functions.text import charge_category, normalize_text, zip5
from crashkit.operators.heavy_hitters import frequent_items
from crashkit.plans.profiles import CURRENT_CRASHES_SQL, PERSON

# SQL equivalent of normalize_text for the checks.
NORMALIZE_SQL = (
    "trim(regexp_replace(upper({col}), '[\\t\\n\\x{{000B}}\\f\\r \\x{{0085}}\\x{{00A0}}\\x{{1680}}"
    "\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'))"
)


def _norm_sql(col: str) -> str:
    return NORMALIZE_SQL.format(col=col)


def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Charges per offence category (see ``charge_category``), every row
    counting, with the number of distinct persons charged."""
    per_person = charges.groupBy(charge_category("CHARGE").alias("category"), *PERSON).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_person.groupBy("category").agg(F.sum("_n").alias("charges"), F.count(F.lit(1)).alias("persons"))


CHARGE_CATEGORY_SQL = """CASE WHEN CHARGE IS NULL THEN 'missing'
  WHEN {n} LIKE '%SPEED%' OR {n} LIKE '%VELOCIDAD%' THEN 'speed'
  WHEN {n} LIKE '%INTOXICATED%' OR {n} LIKE '%OPEN CONTAINER%' THEN 'alcohol'
  WHEN {n} LIKE '%LICENSE%' THEN 'licence'
  WHEN {n} LIKE '%FINANCIAL RESPONSIBILITY%' OR {n} LIKE '%INSURANCE%' THEN 'insurance'
  WHEN {n} LIKE '%SEAT BELT%' THEN 'seat_belt' ELSE 'other' END""".format(n=_norm_sql("CHARGE"))

CHARGE_CATEGORY_COUNTS_SQL = f"""
SELECT {CHARGE_CATEGORY_SQL} AS category, COUNT(*) AS charges,
  COUNT(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS persons
FROM charges GROUP BY 1
"""


def charge_text_variants(charges: DataFrame) -> DataFrame:
    """Normalised charge texts with the raw spellings behind each (sorted by
    code point) and their row count; NULL charges are left out."""
    raw = (
        charges.where(F.col("CHARGE").isNotNull())
        .groupBy(normalize_text("CHARGE").alias("charge_norm"), "CHARGE")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return raw.groupBy("charge_norm").agg(
        F.sort_array(F.collect_list("CHARGE")).alias("variants"), F.sum("_n").alias("charges")
    )


CHARGE_TEXT_VARIANTS_SQL = f"""
SELECT {_norm_sql('CHARGE')} AS charge_norm, list_sort(list(DISTINCT CHARGE)) AS variants, COUNT(*) AS charges
FROM charges WHERE CHARGE IS NOT NULL GROUP BY 1
"""


def zip_normalize(persons: DataFrame) -> DataFrame:
    """Persons per five-digit ZIP (NULL for missing or unusable codes) and
    the number of distinct raw forms behind each."""
    p = persons.select(*PERSON, "DRVR_ZIP").distinct()
    forms = p.groupBy(zip5("DRVR_ZIP").alias("zip5"), "DRVR_ZIP").agg(F.count(F.lit(1)).alias("_n"))
    return forms.groupBy("zip5").agg(F.sum("_n").alias("persons"), F.count("DRVR_ZIP").alias("raw_forms"))


ZIP_NORMALIZE_SQL = """
WITH p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_ZIP FROM persons)
SELECT CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}(-[0-9]{4})?') AND substr(DRVR_ZIP, 1, 5) <> '00000'
  THEN substr(DRVR_ZIP, 1, 5) END AS zip5, COUNT(*) AS persons, COUNT(DISTINCT DRVR_ZIP) AS raw_forms
FROM p GROUP BY 1
"""

# Kinds of damaged property looked for in the free text, as whole words.
PROPERTY_TERMS = [
    "FENCE", "MAILBOX", "POLE", "GUARDRAIL", "SIGN", "SIGNAL", "TREE", "CURB",
    "BUILDING", "TRAILER", "HYDRANT", "BARRIER", "GATE", "LANDSCAPING", "BRIDGE",
]

# Words looked for in crash narratives, as whole words.
NARRATIVE_KEYWORDS = [
    "RAINING", "DITCH", "INTERSECTION", "PEDESTRIAN", "MOTORCYCLE", "CONSTRUCTION", "BRIDGE", "SUPPLEMENT",
]


def matched_terms(text: str, terms: list[str]):
    """Array of the ``terms`` (upper-case words) that occur in ``text`` as
    whole words, ignoring case.

    The text is cut once into its maximal runs of letters; a term matches
    when one of those words, upper-cased, equals it. One pass over each text
    instead of one regular-expression search per term."""
    words = F.split(F.upper(F.col(text)), r"[^\p{L}]+")
    return F.array_intersect(F.array(*[F.lit(t) for t in terms]), words)


def _all_terms(df: DataFrame, terms: list[str], name: str) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(t,) for t in terms], f"{name} string")


def damaged_property_terms(damages: DataFrame, terms: list[str] = PROPERTY_TERMS) -> DataFrame:
    """Per property term: damages rows naming it (repeats count) and distinct
    crashes among them. All terms appear, with zeros."""
    hits = damages.select("CRASH_ID", F.explode(matched_terms("DAMAGED_PROPERTY", terms)).alias("term"))
    per_crash = hits.groupBy("term", "CRASH_ID").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_crash.groupBy("term").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("crashes"))
    return _all_terms(damages, terms, "term").join(counts, "term", "left").select(
        "term",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
    )


DAMAGED_PROPERTY_TERMS_SQL = "WITH t AS (SELECT * FROM (VALUES {vals}) v(term))\n".format(
    vals=", ".join(f"('{t}')" for t in PROPERTY_TERMS)
) + """SELECT t.term, COUNT(d.CRASH_ID) AS rows, COUNT(DISTINCT d.CRASH_ID) AS crashes
FROM t LEFT JOIN damages d ON regexp_matches(d.DAMAGED_PROPERTY, '(?i)(^|[^\\p{L}])' || t.term || '([^\\p{L}]|$)')
GROUP BY 1
"""


def narrative_keyword_counts(crashes: DataFrame, keywords: list[str] = NARRATIVE_KEYWORDS) -> DataFrame:
    """Crashes whose current narrative names each keyword as a whole word.

    Every report version's narrative is reduced to its small array of
    matched keywords first, so the long texts never cross a shuffle; the
    current version's array is then picked per crash.
    """
    flagged = crashes.select("CRASH_ID", "VERSION_NBR", matched_terms("NARRATIVE", keywords).alias("_m"))
    current = flagged.groupBy("CRASH_ID").agg(F.max_by("_m", "VERSION_NBR").alias("_m"))
    counts = current.select(F.explode("_m").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("crashes"))
    return _all_terms(crashes, keywords, "keyword").join(counts, "keyword", "left").select(
        "keyword", F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes")
    )


NARRATIVE_KEYWORD_COUNTS_SQL = "WITH t AS (SELECT * FROM (VALUES {vals}) v(keyword))\n".format(
    vals=", ".join(f"('{k}')" for k in NARRATIVE_KEYWORDS)
) + f"""SELECT t.keyword, COUNT(c.CRASH_ID) AS crashes
FROM t LEFT JOIN ({CURRENT_CRASHES_SQL}) c
  ON regexp_matches(c.NARRATIVE, '(?i)(^|[^\\p{{L}}])' || t.keyword || '([^\\p{{L}}]|$)')
GROUP BY 1
"""


def approx_top_charge_texts(charges: DataFrame, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Normalised charge texts making up at least ``support`` of all non-NULL
    charges, with counts that undercount by at most ``error`` of the total,
    found in one pass over the charges."""
    texts = charges.where(F.col("CHARGE").isNotNull()).select(normalize_text("CHARGE").alias("charge_norm"))
    return frequent_items(texts, "charge_norm", support, error, "approx_charges")
