"""Catalog lookups by accession, free-text term, or gene and organism.

Every kind of lookup is an equi-join, so it scales with both the catalog and the requests:

* accession: on the lower-cased id, or on the id without its ``.version`` when the request has none;
* term: descriptions are indexed by the groups of up to three letters that they hold; a term is looked
  for only where its rarest group occurs, and a term that is a group itself is answered by its count;
* gene: descriptions are indexed by each parenthesised word, which is exactly where
  ``"(" + gene + ")"`` can occur, then filtered for "mRNA" and the organism.

Each distinct lookup is answered once, however many requests ask for it. Matching ignores case. The answer is the smallest matching seq_id, with the number of matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaweave.session import stable

GRAM = 3
# Parts into which the descriptions with one group of letters are dealt.
SALT = 16
_ASKED = ["accession", "term", "gene", "organism"]


def request_kind(requests: DataFrame) -> DataFrame:
    kind = (F.when(F.col("accession").isNotNull(), F.lit("accession"))
            .when(F.col("term").isNotNull(), F.lit("term")).otherwise(F.lit("gene")))
    return requests.withColumn("kind", kind)


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select("seq_id", "is_protein", F.lower("seq_id").alias("lid"),
                          F.lower(F.regexp_replace("seq_id", r"\.[^.]*$", "")).alias("lbase"),
                          F.lower("description").alias("ldesc"))


def _accession_hits(req: DataFrame, keys: DataFrame) -> DataFrame:
    acc = req.filter(F.col("kind") == "accession").select(
        "ask", F.lower("accession").alias("key"), F.col("accession").contains(".").alias("dotted"))
    full = acc.filter("dotted").join(keys.select("seq_id", F.col("lid").alias("key")), "key")
    base = acc.filter(~F.col("dotted")).join(keys.select("seq_id", F.col("lbase").alias("key")), "key")
    return full.select("ask", "seq_id").unionByName(base.select("ask", "seq_id"))


def _groups(text: Column, shortest: int) -> Column:
    """The distinct runs of ``shortest`` to ``GRAM`` letters in a text; shorter ones where the text ends."""
    runs = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))), lambda at: F.substring(text, at, F.lit(size)))
            for size in range(shortest, GRAM + 1)]
    return F.array_distinct(F.concat(*runs))


def _term_answers(asked: DataFrame, keys: DataFrame) -> DataFrame:
    terms = asked.filter("kind = 'term'").select("ask", F.lower("term").alias("term"))
    index = keys.select("seq_id", "ldesc", F.explode(_groups(F.col("ldesc"), 0)).alias("group"))
    held = stable(index.groupBy("group").agg(F.min("seq_id").alias("seq_id"), F.count("*").alias("n_matches")))
    short = terms.filter(F.length("term") <= GRAM).join(held, terms["term"] == held["group"])
    long = terms.filter(F.length("term") > GRAM).withColumn("group", F.explode(_groups(F.col("term"), GRAM)))
    rarest = long.join(held.select("group", "n_matches"), "group", "left").groupBy("ask", "term").agg(
        F.min_by("group", F.coalesce("n_matches", F.lit(0))).alias("group"))
    rarest = rarest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
    places = index.filter(F.length("group") == GRAM).withColumn("salt", F.pmod(F.hash("seq_id"), F.lit(SALT)))
    found = places.join(rarest, ["group", "salt"]).filter(F.col("ldesc").contains(F.col("term")))
    return short.select("ask", "seq_id", "n_matches").unionByName(_counted(found))


def _counted(hits: DataFrame) -> DataFrame:
    return hits.groupBy("ask").agg(F.min("seq_id").alias("seq_id"), F.count_distinct("seq_id").alias("n_matches"))


def _gene_hits(req: DataFrame, keys: DataFrame) -> DataFrame:
    genes = req.filter(F.col("kind") == "gene").select("ask", F.lower("gene").alias("lgene"), F.lower("organism").alias("lorg"))
    index = (keys.filter(~F.col("is_protein"))
             .select("seq_id", "ldesc", F.explode(F.array_distinct(F.regexp_extract_all("ldesc", F.lit(r"\(([^()]*)\)"), 1)))
                     .alias("lgene")))
    return (genes.join(index, "lgene")
            .filter(F.col("ldesc").contains("mrna") & (F.col("lorg").isNull() | F.col("ldesc").contains(F.col("lorg"))))
            .select("ask", "seq_id"))


def sequence_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, kind, seq_id, n_matches): the smallest matching seq_id, null on a miss."""
    req = request_kind(requests).withColumn("ask", F.lower(F.to_json(F.struct("kind", *_ASKED))))
    asked, keys = req.select("ask", "kind", *_ASKED).dropDuplicates(["ask"]), stable(_catalog_keys(catalog))
    answers = _counted(_accession_hits(asked, keys).unionByName(_gene_hits(asked, keys))).unionByName(_term_answers(asked, keys))
    return (req.select("request_id", "kind", "ask").join(answers, "ask", "left")
            .select("request_id", "kind", "seq_id", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")))


def lookup_misses(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests that found nothing, with what they asked for."""
    return requests.join(answers.filter(F.col("n_matches") == 0).select("request_id", "kind"), "request_id")
