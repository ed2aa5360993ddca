"""Column rules for cleaning sample metadata and probe calls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disease states the study recognises, after trimming, case folding and reading a right single
# quotation mark as an apostrophe; each maps to its class label.
STATE_LABELS = {"control": 0, "parkinson's disease": 1}
CLASS_NAMES = {0: "Control", 1: "Parkinson's disease"}

AUTOSOMES = [str(i) for i in range(1, 23)]


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def strip_space_and_quotes(col: Column) -> Column:
    """Remove every leading and trailing white space or double-quote character."""
    return F.regexp_replace(col, r'(?U)^[\s"]+|[\s"]+$', "")


def state_label(state: Column) -> Column:
    """The label of a disease state: 0, 1, or null for anything unrecognised."""
    folded = F.lower(F.translate(strip_space(state), "’", "'"))
    expr = F.lit(None).cast("int")
    for name, label in STATE_LABELS.items():
        expr = F.when(folded == F.lit(name), F.lit(label)).otherwise(expr)
    return expr


def class_name(label: Column) -> Column:
    expr = F.lit(None).cast("string")
    for label_value, name in CLASS_NAMES.items():
        expr = F.when(label == F.lit(label_value), F.lit(name)).otherwise(expr)
    return expr


def valid_beta(beta: Column) -> Column:
    """A beta kept for analysis: null when null, NaN, below 0 or above 1."""
    bad = F.isnan(beta) | (beta < 0) | (beta > 1)
    return F.when(bad, F.lit(None).cast("double")).otherwise(beta)


def beta_problem(beta: Column) -> Column:
    """Why a beta is quarantined, or null when it is usable or simply missing."""
    return (F.when(F.isnan(beta), F.lit("nan"))
            .when(beta < 0, F.lit("below_zero"))
            .when(beta > 1, F.lit("above_one")))


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_autosome(chrom: Column) -> Column:
    return chrom.isin(AUTOSOMES)
