"""Lookup documents: flattening, CSV export and consistency reports.

The colour and year-code lookups exist twice, as tables and as nested JSON
documents. These jobs flatten the documents, export them as seed files, and
list where the two forms disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import years
from pricewright.operators.eligibility import eligible
from pricewright.operators.lookups import enrich_color, flatten_document, lookup_year_code
from pricewright.plans.pricing import with_generic_year
from pricewright.session import lake_root, new_version
from pricewright.sources.csv import read_csv_text, write_csv
from pricewright.sources.tables import read_table

PALETTE_DOC = "brand_palette"
YEAR_CODE_DOC = "year_code_map"


def palette_rows(docs: DataFrame) -> DataFrame:
    """The palette document as (brand, color, color_segment) rows."""
    return flatten_document(docs, PALETTE_DOC, "string", "brand", "color", "color_segment")


def year_code_rows(docs: DataFrame) -> DataFrame:
    """The year-code document as (shape_type, letter, year) rows."""
    return flatten_document(docs, YEAR_CODE_DOC, "int", "shape_type", "letter", "year")


def with_shape_year(df: DataFrame, docs: DataFrame, stamp: str = "year_stamp_holo_dc") -> DataFrame:
    """Add ``_shape``, the product year and letter that the year-code document
    gives a letter-and-shape stamp."""
    codes = year_code_rows(docs).dropDuplicates(["shape_type", "letter"])
    code = years.shape_code(F.col(stamp))
    dated = lookup_year_code(df, codes, code.getField("shape"), code.getField("letter"), "_listed_year")
    return dated.withColumn("_shape", years.shape_decode(F.col(stamp), F.col("_listed_year"))).drop("_listed_year")


def lookup_impact(contracts: DataFrame, current: tuple[DataFrame, DataFrame],
                  planned: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Per brand, how many eligible contracts get another colour segment or product
    year from the planned (colours, year codes) than from the current ones, and their
    total price. A contract counts once, however many lookup entries match it."""
    rows = contracts.transform(eligible).select("brand", "color", "product_year", "year_stamp_holo_dc", "actual_price")
    for i, (colors, codes) in enumerate((current, planned)):
        segment = F.coalesce(F.col("color_segment"), F.lit("Unknown"))
        segments = (colors.groupBy(F.upper("brand").alias("brand"), F.upper("color").alias("color"))
                    .agg(F.array_join(F.sort_array(F.collect_set(segment)), "\n").alias("color_segment")))
        year_codes = codes.groupBy("shape_type", "letter").agg(F.min("year").alias("year"))
        rows = (with_generic_year(enrich_color(rows, segments), year_codes)
                .withColumn(f"_year{i}", F.coalesce("product_year_final", F.lit("Unknown")))
                .withColumnRenamed("color_segment", f"_color{i}")
                .drop("product_year_resolved", "product_year_final", "year_letter_final"))
    color, year = F.col("_color0") != F.col("_color1"), F.col("_year0") != F.col("_year1")
    return rows.groupBy(F.upper(F.trim("brand")).alias("brand")).agg(
        F.count(F.lit(1)).alias("contracts"), F.count_if(color).alias("color_changed"), F.count_if(year).alias("year_changed"),
        F.count_if(color | year).alias("changed"),
        F.coalesce(F.sum(F.when(color | year, F.col("actual_price"))), F.lit(0)).alias("changed_amount"))


def lookup_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What would change in gold if the lookup documents replaced the lookup tables;
    nothing is published."""
    docs = read_table(spark, root, "mapping_documents")
    return lookup_impact(read_table(spark, root, "contract_records"),
                         (read_table(spark, root, "color_segments"), read_table(spark, root, "year_codes")),
                         (palette_rows(docs), year_code_rows(docs)))


def flatten_palette(spark: SparkSession, root: str) -> DataFrame:
    """The palette document under ``root`` as (brand, color, color_segment) rows."""
    return palette_rows(read_table(spark, root, "mapping_documents"))


def flatten_year_codes(spark: SparkSession, root: str) -> DataFrame:
    """The year-code document under ``root`` as (shape_type, letter, year) rows."""
    return year_code_rows(read_table(spark, root, "mapping_documents"))


def export_lookups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write both flattened documents as CSV seed files (header first, empty
    field for NULL) and return the files read back as (lookup, k1, k2, value)."""
    outputs = {
        "palette": (palette_rows(docs), ["brand", "color", "color_segment"]),
        "year_codes": (year_code_rows(docs), ["shape_type", "letter", "year"]),
    }
    parts = []
    for name, (df, cols) in outputs.items():
        path = f"{folder}/{name}"
        # A seed is one file; the document size is bounded when it is parsed.
        write_csv(df.select(*[F.col(c).cast("string") for c in cols]).coalesce(1), path, null_value="")
        back = read_csv_text(spark, path, cols, null_value="")
        parts.append(back.select(F.lit(name).alias("lookup"), F.col(cols[0]).alias("k1"),
                                 F.col(cols[1]).alias("k2"), F.col(cols[2]).alias("value")))
    return parts[0].unionByName(parts[1])


def export_lookups_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export both lookup documents as CSV seed files under the lake (or ``folder``) and return them read back."""
    out = folder or f"{lake_root(spark)}/exports/lookups/{new_version()}"
    return export_lookups(spark, read_table(spark, root, "mapping_documents"), out)


def palette_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """(brand, color) pairs whose segment differs between the colour table and
    the palette document, or that only one of them lists."""
    table = read_table(spark, root, "color_segments").select(
        "brand", "color", F.col("color_segment").alias("table_segment"))
    doc = palette_rows(read_table(spark, root, "mapping_documents")).select(
        "brand", "color", F.col("color_segment").alias("document_segment"))
    j = table.join(doc, ["brand", "color"], "full")
    return (j.filter(~F.col("table_segment").eqNullSafe(F.col("document_segment")))
            .select("brand", "color", "table_segment", "document_segment").distinct())


def year_code_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """(shape_type, letter) pairs whose year differs between the year-code table
    and document, or that only one of them lists."""
    table = read_table(spark, root, "year_codes").select(
        "shape_type", "letter", F.col("year").alias("table_year"))
    doc = year_code_rows(read_table(spark, root, "mapping_documents")).select(
        "shape_type", "letter", F.col("year").alias("document_year"))
    j = table.join(doc, ["shape_type", "letter"], "full")
    return (j.filter(~F.col("table_year").eqNullSafe(F.col("document_year")))
            .select("shape_type", "letter", "table_year", "document_year"))


def lookup_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Colour keys (upper-cased, untrimmed) held by two or more lookup rows."""
    c = read_table(spark, root, "color_segments")
    return (c.groupBy(F.upper("brand").alias("brand_key"), F.upper("color").alias("color_key"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("color_segment").alias("segments"))
            .filter(F.col("rows") >= 2))


def color_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """(brand, color) keys of eligible contracts that find no colour segment."""
    c = read_table(spark, root, "contract_records").transform(eligible).select(
        F.upper("brand").alias("brand_key"), F.upper("color").alias("color_key"))
    keys = read_table(spark, root, "color_segments").select(
        F.upper("brand").alias("_b"), F.upper("color").alias("_c"))
    misses = c.join(keys,
                    (F.col("brand_key") == F.col("_b")) & (F.col("color_key") == F.col("_c")), "left_anti")
    return misses.groupBy("brand_key", "color_key").agg(F.count(F.lit(1)).alias("rows"))


def code_evidence(contracts: DataFrame, codes: DataFrame) -> DataFrame:
    """The year that contracts with a typed-in year suggest for each stamp shape and letter,
    beside the year that the lookup gives.

    Stamps that name a year themselves are no evidence. The most frequent year is the
    likely one, on a tie the earliest."""
    stamp, year = years.stamp_clean(F.col("year_stamp_holo_dc")), F.trim("product_year")
    pair = ["shape_type", "letter"]
    seen = (contracts.filter(year.rlike(r"^(19|20)[0-9]{2}\z") & years.stamp_explicit_year(stamp).isNull())
            .groupBy(years.stamp_shape(stamp).alias("shape_type"), years.stamp_letter(stamp).alias("letter"), year.cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n")).dropna(subset=pair)
            .groupBy(*pair).agg(F.sum("n").alias("contracts"), F.max(F.struct("n", (-F.col("year")).alias("year"))).alias("likely")))
    listed = codes.groupBy(*pair).agg(F.min("year").alias("lookup_year"))
    return seen.join(listed, pair, "full").select(
        *pair, F.coalesce("contracts", F.lit(0)).alias("contracts"), (-F.col("likely.year")).alias("likely_year"),
        F.coalesce("likely.n", F.lit(0)).alias("likely_contracts"), "lookup_year")


def year_code_evidence(spark: SparkSession, root: str) -> DataFrame:
    """What the source contracts say about the year-code lookup."""
    return code_evidence(read_table(spark, root, "contract_records"), read_table(spark, root, "year_codes"))
