"""Code-to-label lookup tables parsed from the codebook and its territory annex."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from cutline.functions.parsing import to_code
from cutline.functions.text import strip, to_title_case
from cutline.operators.ordering import forward_fill
from cutline.operators.reshape import union_with_tag
from cutline.runtime import materialise
from cutline.sources.feeds import CODEBOOK, CODEBOOK_CELLS, TERRITORY_CODES
from cutline.sources.workspace import Artefact, Workspace

CODEBOOK_LABELS = Artefact("codebook_labels", ("section", "code"), "string")
TERRITORY_LABELS = Artefact(
    "territory_labels", ("level", "code"), "struct<label:string,region_code:string>"
)

# Codebook variables to extract, mapped to their section names.
CODEBOOK_SECTIONS = {"GRUPO_DEPENDENCIA": "dependencia", "RAMA_EDUCACIONAL": "rama"}
# Matches items such as "1. label" or "H2) label", capturing the code and the label up to the end of the line.
ITEM_PATTERN = r"(?U)\A([0-9]+|[HT][0-9])[.)]\s*([^\r\n]+)"
# Maximum length of a remark. A longer non-item line describes the next variable and ends the section.
REMARK_LENGTH = 40
NO_SECTION = ""


def parse_codebook(lines: DataFrame) -> DataFrame:
    """Extract the ``label`` for each ``section`` and ``code``, keeping the last occurrence of a duplicate code."""
    text = col("text")
    section_start = coalesce(
        *[
            when(text.contains(variable), section)
            for variable, section in CODEBOOK_SECTIONS.items()
        ]
    )
    section_end = when(
        ~text.rlike(ITEM_PATTERN) & (length(text) > REMARK_LENGTH), NO_SECTION
    )
    tagged_lines = lines.select(
        "fila", strip(concat_ws(" ", *CODEBOOK_CELLS)).alias("text")
    ).withColumns(
        {
            "section": coalesce(section_start, section_end),
            "is_item": section_start.isNull() & text.rlike(ITEM_PATTERN),
        }
    )
    return (
        forward_fill(tagged_lines, "fila", "section")
        .filter(col("is_item") & (col("section") != NO_SECTION))
        .groupBy("section", regexp_extract(text, ITEM_PATTERN, 1).alias("code"))
        .agg(
            max_by(strip(regexp_extract(text, ITEM_PATTERN, 2)), "fila").alias("label")
        )
    )


def parse_territories(annex: DataFrame) -> DataFrame:
    """Extract the ``label`` per ``level`` and ``code``, and each commune's ``region_code``. Later rows take precedence."""
    parsed = annex.withColumns(
        {"region": to_code("cod_reg"), "comuna": to_code("cod_comuna")}
    )
    rows_by_level = {
        "region": parsed.select(
            "fila", "region", "region_nombre", lit(None).cast("string")
        ),
        "comuna": parsed.select("fila", "comuna", "com_nombre", "region"),
    }
    aligned_by_level = {
        level: df.toDF("fila", "code", "name", "region")
        for level, df in rows_by_level.items()
    }
    return (
        union_with_tag("level", aligned_by_level)
        .filter(isnotnull("code"))
        .groupBy("level", "code")
        .agg(
            to_title_case(strip(max_by("name", "fila"))).alias("label"),
            max_by("region", when(isnotnull("region"), col("fila"))).alias(
                "region_code"
            ),
        )
    )


def load_school_types(workspace: Workspace) -> DataFrame:
    """Load the ``code`` and ``label`` of each school type."""
    if workspace.use_stored(CODEBOOK_LABELS.name):
        labels = workspace.read_artefact(CODEBOOK_LABELS).withColumnRenamed(
            "value", "label"
        )
    else:
        labels = parse_codebook(workspace.feed(CODEBOOK))
    return labels.filter(col("section") == "dependencia").select("code", "label")


def load_territories(workspace: Workspace) -> DataFrame:
    if workspace.use_stored(TERRITORY_LABELS.name):
        return workspace.read_artefact(TERRITORY_LABELS).select(
            "level", "code", "value.*"
        )
    return parse_territories(workspace.feed(TERRITORY_CODES))


def load_region_labels(workspace: Workspace) -> DataFrame:
    """Load the ``code`` and ``label`` of each region with a non-null label."""
    is_labelled_region = (col("level") == "region") & isnotnull("label")
    return (
        load_territories(workspace).filter(is_labelled_region).select("code", "label")
    )


def codebook_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and publish school type and educational branch labels from the free-text codebook."""
    workspace = Workspace(spark, input_dir, output_dir)
    labels = materialise(parse_codebook(workspace.feed(CODEBOOK)))
    workspace.write_artefact(CODEBOOK_LABELS, labels, "label")
    return labels


def territory_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and publish region and commune labels, and the commune-to-region mapping."""
    workspace = Workspace(spark, input_dir, output_dir)
    labels = materialise(parse_territories(workspace.feed(TERRITORY_CODES)))
    workspace.write_artefact(TERRITORY_LABELS, labels, struct("label", "region_code"))
    return labels
