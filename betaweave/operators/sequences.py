"""Whole-table sequence jobs: summaries, composition, codons, codes, translation, strand forms.

Input is a catalog DataFrame (seq_id, description, seq, is_protein). Everything is a native
column expression per row; counts explode words and aggregate by (seq_id, word), which is
pre-aggregated inside each task (one sequence lives in one task) before a small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betaweave.functions.genetic_code import back_translation_table, translation_table
from betaweave.functions.residues import NUCLEOTIDE_ALPHABET, PROTEIN_ALPHABET
from betaweave.functions.seq_exprs import complement, letters, reverse_complement, string_map, words


def nucleotides(catalog: DataFrame) -> DataFrame:
    return catalog.filter(~F.col("is_protein"))


def proteins(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("is_protein"))


def sequence_summary(catalog: DataFrame, preview: int = 100) -> DataFrame:
    """Id, description, kind, length in characters and the first ``preview`` characters."""
    return catalog.select("seq_id", "description", "is_protein", F.length("seq").cast("int").alias("length"),
                          F.substring("seq", 1, preview).alias("head"))


def _strands(catalog: DataFrame, names=("forward", "reverse")) -> DataFrame:
    up = F.upper(F.col("seq"))
    both = F.array(F.struct(F.lit(names[0]).alias("strand"), up.alias("s")),
                   F.struct(F.lit(names[1]).alias("strand"), reverse_complement(up).alias("s")))
    return nucleotides(catalog).select("seq_id", F.explode(both).alias("x")) \
        .select("seq_id", F.col("x.strand").alias("strand"), F.col("x.s").alias("s"))


def base_counts(catalog: DataFrame) -> DataFrame:
    """Count and share of every symbol on the forward and reverse-complement strand."""
    strands = _strands(catalog)
    return (strands.select("seq_id", "strand", F.length("s").alias("len"), F.explode(letters(F.col("s"))).alias("symbol"))
            .groupBy("seq_id", "strand", "symbol")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.first("len").alias("len"))
            .select("seq_id", "strand", "symbol", "n", (F.col("n") / F.col("len")).alias("share")))


def dimer_counts(catalog: DataFrame) -> DataFrame:
    """Overlapping two-letter words of each upper-cased nucleotide sequence."""
    seqs = nucleotides(catalog).select("seq_id", letters(F.upper(F.col("seq"))).alias("c"))
    return (seqs.select("seq_id", F.explode(words(F.col("c"), 2, 1)).alias("dimer"))
            .groupBy("seq_id", "dimer").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def codon_usage(catalog: DataFrame, frames: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Codon counts in each frame of both strands; the minus strand is reverse-complemented first."""
    strands = _strands(catalog, ("+", "-")).select("seq_id", "strand", letters(F.col("s")).alias("c"))
    per_frame = F.array(*[F.struct(F.lit(f).alias("frame"), words(F.col("c"), 3, 3, f - 1).alias("w"))
                          for f in frames])
    framed = strands.select("seq_id", "strand", F.explode(per_frame).alias("x"))
    return (framed.select("seq_id", "strand", F.col("x.frame").cast("int").alias("frame"),
                          F.explode(F.col("x.w")).alias("codon"))
            .groupBy("seq_id", "strand", "frame", "codon").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def _encode(chars, alphabet: str):
    return F.transform(chars, lambda ch: F.instr(F.lit(alphabet), ch).cast("int"))


def _decode(codes, alphabet: str, unknown: str):
    return F.array_join(F.transform(codes, lambda c: F.when(c == 0, F.lit(unknown))
                                    .otherwise(F.substring(F.lit(alphabet), c, 1))), "")


def encode_sequences(catalog: DataFrame) -> DataFrame:
    """Integer codes (1-based alphabet positions, 0 unknown) and their decoding, per sequence.

    Proteins use ARNDCQEGHILKMFPSTWYV (unknown decodes to X); nucleotides ACGT with U read as T
    (unknown decodes to N).
    """
    up = F.upper(F.col("seq"))
    nt = letters(F.replace(up, F.lit("U"), F.lit("T")))
    aa = letters(up)
    codes = F.when(F.col("is_protein"), _encode(aa, PROTEIN_ALPHABET)).otherwise(_encode(nt, NUCLEOTIDE_ALPHABET))
    out = catalog.select("seq_id", "is_protein", codes.alias("codes"))
    decoded = F.when(F.col("is_protein"), _decode(F.col("codes"), PROTEIN_ALPHABET, "X")) \
        .otherwise(_decode(F.col("codes"), NUCLEOTIDE_ALPHABET, "N"))
    return out.select("seq_id", "codes", decoded.alias("decoded"))


def dna(seq: Column) -> Column:
    """Upper-case letters with U read as T."""
    return F.replace(F.upper(seq), F.lit("U"), F.lit("T"))


def translation(seq: Column, table: int = 1) -> Column:
    """Protein of upper-case DNA: triplets from position 0, stops as ``*``, ambiguity resolved."""
    full = translation_table(table)
    code = string_map(full)
    # Plain codons (the bulk of any sequence) index a 64-entry array in O(1); only triplets with
    # an ambiguity letter fall back to the full IUPAC map, whose lookup is a scan of its keys.
    plain = F.array(*[F.lit(full[x + y + z]) for x in "TCAG" for y in "TCAG" for z in "TCAG"])

    def residue(w):
        p = [F.instr(F.lit("TCAG"), F.substring(w, k, 1)) for k in (1, 2, 3)]
        index = (p[0] - 1) * 16 + (p[1] - 1) * 4 + p[2]
        return F.when((p[0] > 0) & (p[1] > 0) & (p[2] > 0), F.element_at(plain, index)) \
            .otherwise(F.coalesce(F.try_element_at(code, w), F.lit("X")))

    return F.array_join(F.transform(words(seq, 3, 3), residue), "")


def translate_sequences(catalog: DataFrame, table: int = 1) -> DataFrame:
    """Protein of each nucleotide sequence."""
    seqs = nucleotides(catalog).select("seq_id", letters(dna(F.col("seq"))).alias("c"))
    return seqs.select("seq_id", translation(F.col("c"), table).alias("protein"))


# Codons that end a reading frame, those with an ambiguous last or middle letter included.
STOP_CODONS = ["TAA", "TAG", "TGA", "TAR", "TRA"]


def _frames(chars: Column, strand: str) -> Column:
    """The longest complete reading frame of each of a strand's three frames, as sortable structs."""

    def step(state, codon):
        """Keep the first ATG since the last stop, and the longest stretch from such an ATG to its stop."""
        start, stop = codon["at"], codon["stop"]
        length = F.when(stop & (state["open"] >= 0), start + 3 - state["open"]).otherwise(0)
        better = length > state["length"]
        return F.struct(
            F.when(stop, -1).when(state["open"] < 0, start).otherwise(state["open"]).alias("open"),
            F.when(better, length).otherwise(state["length"]).alias("length"),
            F.when(better, state["open"]).otherwise(state["start"]).alias("start"))

    def longest(offset: int) -> Column:
        codons = F.transform(words(chars, 3, 3, offset), lambda w, i: F.struct(
            (i * 3 + offset).alias("at"), w.isin(STOP_CODONS).alias("stop"), (w == "ATG").alias("begin")))
        marks = F.filter(codons, lambda c: c["stop"] | c["begin"])
        none = F.struct(F.lit(-1).alias("open"), F.lit(0).alias("length"), F.lit(-1).alias("start"))
        found = F.aggregate(marks, none, step)
        # The largest struct is the longest frame; ties go to the forward strand, then to the smaller start.
        return F.struct(found["length"].alias("length"), F.lit(strand == "+").alias("forward"), (-found["start"]).alias("back"))

    return F.array(*[longest(offset) for offset in range(3)])


def longest_orfs(catalog: DataFrame) -> DataFrame:
    """The longest open reading frame of each nucleotide sequence, ATG to stop, over both strands.

    ``start`` counts from 0 on the strand read, ``length`` includes the stop and ``protein`` leaves it out.
    A sequence without a complete frame has length 0 and nulls.
    """
    seqs = nucleotides(catalog).select("seq_id", dna(F.col("seq")).alias("forward"))
    seqs = seqs.select("seq_id", letters(F.col("forward")).alias("plus"), letters(reverse_complement(F.col("forward"))).alias("minus"))
    best = F.array_max(F.concat(_frames(F.col("plus"), "+"), _frames(F.col("minus"), "-")))
    found = seqs.withColumn("best", best).select("*", F.col("best.length").alias("length"), (-F.col("best.back")).alias("start"))
    read = F.slice(F.when(F.col("best.forward"), F.col("plus")).otherwise(F.col("minus")), F.col("start") + 1, F.col("length") - 3)
    found = found.withColumn("read", F.when(F.col("length") > 0, read))
    complete = lambda value: F.when(F.col("length") > 0, value)
    return found.select(
        "seq_id", complete(F.when(F.col("best.forward"), "+").otherwise("-")).alias("strand"), complete(F.col("start")).alias("start"),
        "length", complete(translation(F.col("read"))).alias("protein"))


def back_translate(catalog: DataFrame, table: int = 1) -> DataFrame:
    """DNA from each protein using the first codon (TCAG order) of each residue; unknown gives NNN."""
    code = string_map(back_translation_table(table))
    seqs = proteins(catalog).select("seq_id", letters(F.upper(F.col("seq"))).alias("c"))
    codons = F.transform(F.col("c"), lambda r: F.coalesce(F.try_element_at(code, r), F.lit("NNN")))
    return seqs.select("seq_id", F.array_join(codons, "").alias("dna"))


def strand_views(catalog: DataFrame) -> DataFrame:
    """RNA and DNA forms (upper case), reverse, complement and reverse complement (case kept)."""
    s = F.col("seq")
    up = F.upper(s)
    return nucleotides(catalog).select(
        "seq_id",
        F.replace(up, F.lit("T"), F.lit("U")).alias("rna"),
        F.replace(up, F.lit("U"), F.lit("T")).alias("dna"),
        F.reverse(s).alias("reverse"),
        complement(s).alias("complement"),
        reverse_complement(s).alias("reverse_complement"),
    )


def _equals(letter: str):
    return lambda x: x == F.lit(letter)


def nucleotide_density(catalog: DataFrame, window: int = 200, include_last: bool = False) -> DataFrame:
    """A, T, G and C fractions of tumbling windows, reported at window start + window // 2.

    Windows start at 0, window, 2 x window, ... strictly below length - window, so a last complete
    window is dropped unless ``include_last``; the denominator is always ``window``.
    """
    seqs = nucleotides(catalog).select("seq_id", letters(F.upper(F.col("seq"))).alias("c"))
    n = F.size(F.col("c"))
    limit = n - window if not include_last else n - window + 1
    count = F.when(limit > 0, F.floor((limit - 1) / window) + 1).otherwise(F.lit(0))

    def one(k):
        part = F.slice(F.col("c"), k * window + 1, window)
        share = {b: F.size(F.filter(part, _equals(b))) / F.lit(float(window)) for b in "ATGC"}
        return F.struct((k * window + window // 2).cast("int").alias("position"),
                        share["A"].alias("a"), share["T"].alias("t"), share["G"].alias("g"), share["C"].alias("c"))

    wins = F.when(count > 0, F.transform(F.sequence(F.lit(0), (count - 1).cast("int")), one))
    return seqs.select("seq_id", F.explode(wins).alias("w")).select("seq_id", "w.*")


def fasta_text(catalog: DataFrame, width: int = 60) -> DataFrame:
    """FASTA text per sequence: header line, then lines of ``width`` letters, each ending with LF.

    The header repeats the id only when the description does not already start with it.
    """
    first_token = F.regexp_extract(F.col("description"), r"(?U)^\s*(\S*)", 1)
    header = F.when(first_token == F.col("seq_id"), F.concat(F.lit(">"), F.col("description"))) \
        .otherwise(F.concat(F.lit(">"), F.col("seq_id"), F.lit(" "), F.col("description")))
    body = F.regexp_replace(F.col("seq"), f"(.{{1,{width}}})", "$1\n")
    return catalog.select("seq_id", F.concat(header, F.lit("\n"), body).alias("text"))
