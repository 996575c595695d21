"""Learned and scored fills: activity category from sheet text, village from address words."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.functions.coords import parse_coordinates
from petaspark.functions.text import fold_name
from petaspark.operators import spatial as SP
from petaspark.operators.geocode import lookup_coordinates
from petaspark.plans.quality import village_name_mentions

NUM_FEATURES = 1 << 16


def _category_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=NUM_FEATURES),
        StringIndexer(inputCol="kategori", outputCol="_label", handleInvalid="skip"),
        NaiveBayes(featuresCol="_tf", labelCol="_label", modelType="multinomial", smoothing=1.0),
    ])


def _with_text(sheet: DataFrame) -> DataFrame:
    return sheet.withColumn("_text", F.lower(F.concat_ws(" ", F.coalesce("kegiatan", F.lit("")),
                                                         F.coalesce("isu", F.lit("")))))


def train_category_model(labelled: DataFrame):
    return _category_pipeline().fit(_with_text(labelled))


def _predict(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[2].labels
    scored = model.transform(_with_text(rows))
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return back.transform(scored)


def category_classifier(sheet: DataFrame) -> DataFrame:
    """Train on sheet rows with a category; predict for all; fill the missing ones."""
    labelled = sheet.where(F.col("kategori").isNotNull() & (F.trim("kategori") != ""))
    model = train_category_model(labelled)
    out = _predict(model, sheet)
    missing = F.col("kategori").isNull() | (F.trim("kategori") == "")
    return out.select("sheet_row", "kegiatan", "kategori", "predicted_category",
                      F.when(missing, F.col("predicted_category")).otherwise(F.col("kategori"))
                      .alias("category"), missing.alias("filled"))


def category_holdout_accuracy(sheet: DataFrame, seed: int = 11) -> float:
    labelled = sheet.where(F.col("kategori").isNotNull() & (F.trim("kategori") != ""))
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = train_category_model(train)
    scored = _predict(model, test)
    row = scored.agg(F.avg((F.col("predicted_category") == F.col("kategori")).cast("double"))).first()
    return float(row[0] or 0.0)


def predict_village(reports: DataFrame, villages: DataFrame) -> DataFrame:
    """Best village per report from names in its address; ``reports(id_laporan, alamat, kabkot)``.

    A village qualifies when its name occurs in the address as whole words.  Score: one for the
    name, one if its district name also occurs, one if the reported regency matches its regency.
    Ties go to the longer name, then the lower feature_pos.
    """
    mentions = village_name_mentions(reports, "id_laporan", "alamat", villages)
    scored = mentions.join(reports.select("id_laporan", "alamat", "kabkot"), "id_laporan").withColumn(
        "score", 1 + F.coalesce(F.col("alamat").contains(F.col("wadmkc")).cast("int"), F.lit(0))
        + F.coalesce((fold_name(F.col("kabkot")) == fold_name(F.col("wadmkk"))).cast("int"), F.lit(0)))
    best = scored.groupBy("id_laporan").agg(F.min(F.struct(
        (-F.col("score")).alias("s"), (-F.length("name")).alias("l"), F.col("feature_pos"),
        F.col("kdepum"))).alias("b"))
    return reports.select("id_laporan").join(best, "id_laporan", "left").select(
        "id_laporan", F.col("b.kdepum").alias("village_code"),
        F.col("b.feature_pos").alias("feature_pos"), (-F.col("b.s")).alias("score"))


def _resolution(laporan: DataFrame, gazetteer: DataFrame) -> DataFrame:
    rows = laporan.where(F.col("alamat").isNotNull() & (F.col("alamat") != "")).select(
        "id_laporan", "alamat", "kabkot")
    return lookup_coordinates(rows, gazetteer, "alamat").withColumn(
        "_p", parse_coordinates(F.col("coord")))


def village_from_address_model(laporan: DataFrame, gazetteer: DataFrame, villages: DataFrame) -> DataFrame:
    """Predicted village of reports whose address the gazetteer cannot resolve."""
    unresolved = _resolution(laporan, gazetteer).where(~F.col("_p.ok")).select(
        "id_laporan", "alamat", "kabkot")
    return predict_village(unresolved, villages)


def village_model_accuracy(laporan: DataFrame, gazetteer: DataFrame, villages: DataFrame) -> float:
    """Share of resolved, located reports whose predicted village is the located one."""
    resolved = _resolution(laporan, gazetteer).where("_p.ok").select(
        "id_laporan", "alamat", "kabkot", F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))
    located = SP.locate_points(resolved, SP.village_features(villages), attributes=["village_code"])
    truth = located.where(F.col("village_code").isNotNull()).select(
        "id_laporan", "alamat", "kabkot", F.col("village_code").alias("truth"))
    pred = predict_village(truth, villages)
    row = truth.join(pred, "id_laporan").agg(
        F.avg(F.coalesce((F.col("village_code") == F.col("truth")).cast("double"), F.lit(0.0)))).first()
    return float(row[0] or 0.0)
