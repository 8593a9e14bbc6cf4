"""Per-file licence detection using only built-in Spark functions.

Licence files are matched on their full text. Any file containing legal keywords also yields these
candidate passages: every paragraph, each licence in an SPDX tag, each excerpt bounded by a long
template's first and last words, and any header comment, sentence or paragraph span with a keyword.
Each distinct passage is scored against the templates by the cosine similarity of sparse TF-IDF
vectors, computed with a join on terms. A file that declares no licence inherits from the licence
files in the nearest enclosing folder that has any.

IDF is computed over the templates' licences, so a file's result never depends on unrelated files.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundery.llm.licence_templates import RIGHTS_RESERVED, SPDX_TAG, TEMPLATES
from refundery.operators.joins import skew_join
from refundery.storage.scratch import materialize

# Licence id reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

_LICENCE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_.][\w.-]*)?(?<!\.(?:py|js|ts|go|rs|java|c|h|cpp|json))$"
_LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|rights\s+reserved|permission|redistribut|public\s+domain|\bcc(?:0|[ -]by)"
_HEADER_COMMENT_PATTERN = r"\A\uFEFF?(?:\s*+(?:(?:#|//|--|;|%)[^\n]*+|(?s:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3})))++"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|[.!?]\s++(?=\p{Lu})"
_TERM_PATTERN = r"\p{L}++\d*+|\d++(?:\.[1-9]\d*+)?"
_SPDX_TAG_PATTERN = SPDX_TAG + r"([\w .+()-]++)"
_SPDX_OPERATOR_PATTERN = r"(?i)\s(?:or|and|with)\s"
# Version suffixes such as `.0` and `-or-later`, and copyright holder names, do not help identify the licence.
_NOISE_PATTERN = (
    r"(?<=\d)(?:\.0|-only|-or-later)\b|(?:copyright\s*+(?:\(c\)|©|\d{4})|©)[^.\n]*+"
)

# Parts of a licence resemble related licences, so additional licences in a file must match almost verbatim.
_MIN_ADDITIONAL_MATCH_SIMILARITY = 0.93

# Templates with at least this many words span multiple lines, so they are also located by their first and last words.
_LONG_TEMPLATE_WORDS, _END_WORDS = 20, 4


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_similarity: float = 0.75,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Detect each file's licence using `templates` of (licence id, text) pairs. Returns these columns:

    - `doc_id`, `path`: unchanged; paths are `/`-separated and should start with the repository name
    - `licence`: null if none is found, `NOASSERTION` for a licence file that matches no template
    - `similarity`: the cosine similarity of the selected passage and template, at least `min_similarity`
    - `basis`: 'own' or 'inherited'
    - `declared_in`: the path of the file that declares the licence
    - `licences`: a sorted array of `licence` and all others in the file, or in the licence files it inherits from

    Within a file, the match with the highest evidence score (TF-IDF dot product) is selected. Within a
    folder, the best-matching licence file is selected. Ties go to the lowest licence id, then path.
    Null or empty texts declare no licence, and rows with a null path inherit none. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    inputs = files.select(
        F.col(key).alias("doc_id"), F.col(path).alias("path"), F.col(text).alias("text")
    )
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_licence_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENCE_FILE_PATTERN),
        F.lit(False),
    )
    parsed_files = materialize(
        inputs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "path",
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "folder"
            ),
            is_licence_file.alias("is_licence_file"),
            _extract_passages(F.col("text"), is_licence_file, templates).alias(
                "passages"
            ),
        )
    )
    max_term_offset = max(
        len(_split_words(template_text)) for _, template_text in templates
    )
    declared = _match_declared_licences(
        parsed_files,
        _build_template_vectors(files.sparkSession, templates),
        min_similarity,
        max_term_offset,
    )
    fallback_licence = F.when(F.col("is_licence_file"), UNRECOGNISED)
    joined = parsed_files.drop("passages").join(declared, "row", "left")
    licence = F.coalesce("licence", fallback_licence)
    file_licences = materialize(
        joined.withColumns(
            {"licence": licence, "licences": F.coalesce("licences", F.array(licence))}
        )
    )
    has_own_licence = F.col("licence").isNotNull()
    resolved = F.when(has_own_licence, _licence_match_struct()).otherwise(
        F.col("inherited")
    )
    return skew_join(
        file_licences, _resolve_inherited_licences(file_licences), ["folder"], "left"
    ).select(
        "doc_id",
        "path",
        resolved["licence"].alias("licence"),
        resolved["similarity"].alias("similarity"),
        F.when(has_own_licence, "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .alias("basis"),
        resolved["path"].alias("declared_in"),
        resolved["licences"].alias("licences"),
    )


def _licence_match_struct() -> Column:
    return F.struct("licence", "path", "similarity", "licences")


def _extract_passages(
    text: Column, is_licence_file: Column, templates: Sequence[tuple[str, str]]
) -> Column:
    """Return a struct of ordered `paragraphs` and `other` candidate passages, or null if there are no candidates."""
    header = F.when(is_licence_file, text).otherwise(
        F.regexp_extract(text, _HEADER_COMMENT_PATTERN, 0)
    )
    spdx_expression = F.array_join(
        F.regexp_extract_all(text, F.lit(_SPDX_TAG_PATTERN)), " AND "
    )
    tags = F.transform(
        F.split(spdx_expression, _SPDX_OPERATOR_PATTERN),
        lambda name: F.concat(F.lit(SPDX_TAG), name),
    )
    tag_passages = F.when(text.contains(SPDX_TAG), tags).otherwise(F.array())
    candidates = F.concat(
        F.array(header), tag_passages, F.split(text, _SENTENCE_BREAK_PATTERN)
    )
    keyword_passages = F.filter(
        candidates, lambda passage: passage.rlike(_LEGAL_KEYWORD_PATTERN)
    )
    template_passages = (
        F.regexp_extract_all(text, F.lit(pattern))
        for pattern in _build_template_patterns(templates)
    )
    other_passages = F.array_distinct(F.concat(keyword_passages, *template_passages))
    split_text = F.struct(
        F.split(text, _PARAGRAPH_BREAK_PATTERN).alias("paragraphs"),
        other_passages.alias("other"),
    )
    full_text = F.struct(F.array().alias("paragraphs"), F.array(text).alias("other"))
    return F.when(text.rlike(_LEGAL_KEYWORD_PATTERN), split_text).when(
        is_licence_file, full_text
    )


def _build_template_patterns(templates: Sequence[tuple[str, str]]) -> list[str]:
    """Build regexes that extract long templates even when no blank line separates them from the surrounding text."""
    max_lengths = {}
    for _, template_text in templates:
        if len(words := _split_words(template_text)) >= _LONG_TEMPLATE_WORDS:
            anchors = tuple(
                r"[^\p{L}\p{N}]++".join(anchor)
                for anchor in (words[:_END_WORDS], words[-_END_WORDS:])
            )
            max_lengths[anchors] = max(max_lengths.get(anchors, 0), len(template_text))
    # Allow extra length for indentation and comment markers. The lookahead stops a false match consuming a real one.
    return [
        f"(?isu)(?=({prefix}.{{0,{3 * length}}}?{suffix}))"
        for (prefix, suffix), length in max_lengths.items()
    ]


def _split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text)


def _build_paragraph_spans(parsed_files: DataFrame, max_term_offset: int) -> DataFrame:
    """Return `(row, wording, run)` for every paragraph and every multi-paragraph span containing a legal keyword.

    A span is extended until it exceeds `max_term_offset` terms. `run` holds the term offsets of its
    `first` and `last` paragraphs within the file, and is null for a single paragraph.
    """
    paragraphs = parsed_files.select(
        "row", F.posexplode("passages.paragraphs").alias("place", "paragraph")
    )
    with_counts = paragraphs.withColumn(
        "terms", F.size(_extract_terms("paragraph"))
    ).filter(F.col("terms") > 0)
    file_window = Window.partitionBy("row")
    with_offsets = with_counts.withColumn(
        "start", F.sum("terms").over(file_window.orderBy("place")) - F.col("terms")
    )
    lookahead = F.collect_list(F.struct("start", "paragraph")).over(
        file_window.orderBy("start").rangeBetween(0, max_term_offset)
    )
    with_lookahead = with_offsets.select(
        "row", F.col("start").alias("first"), F.sort_array(lookahead).alias("ahead")
    )
    spans = with_lookahead.select(
        "*", F.posexplode("ahead.start").alias("added", "last")
    )
    span_text = F.array_join(F.slice("ahead.paragraph", 1, F.col("added") + 1), "\n\n")
    span_bounds = F.when(F.col("added") > 0, F.struct("first", "last"))
    passages = spans.select("row", span_text.alias("wording"), span_bounds.alias("run"))
    return passages.filter(
        F.col("run").isNull() | F.col("wording").rlike(_LEGAL_KEYWORD_PATTERN)
    )


def _extract_terms(text: str) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text), _NOISE_PATTERN, " "), F.lit(_TERM_PATTERN), 0
    )


def _compute_term_frequencies(df: DataFrame, text: str) -> DataFrame:
    """Return each `term` in `text` with its sublinear `frequency`, 1 + ln(count), grouped by the other columns."""
    exploded = df.withColumn("term", F.explode(_extract_terms(text))).drop(text)
    return exploded.groupBy(*exploded.columns).agg(
        (1 + F.ln(F.count("*"))).alias("frequency")
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build TF-IDF vectors as `(template, licence, term, rarity, unit_weight)`. `rarity` is IDF scaled to at most 1."""
    licences, template_texts = zip(*templates, strict=True)
    template_table = pa.table(
        {
            "template": range(len(templates)),
            "licence": licences,
            "wording": template_texts,
        }
    )
    smoothed_licence_count = len(set(licences)) + 1
    licences_with_term = F.size(
        F.collect_set("licence").over(Window.partitionBy("term"))
    )
    idf = F.ln(smoothed_licence_count / licences_with_term) / F.ln(
        F.lit(smoothed_licence_count)
    )
    terms = _compute_term_frequencies(
        spark.createDataFrame(template_table).coalesce(1), "wording"
    ).withColumn("rarity", idf)
    weight = F.col("frequency") * F.col("rarity")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return materialize(
        terms.select(
            "template",
            "licence",
            "term",
            "rarity",
            (weight / norm).alias("unit_weight"),
        )
    )


def _match_declared_licences(
    parsed_files: DataFrame,
    template_vectors: DataFrame,
    min_similarity: float,
    max_term_offset: int,
) -> DataFrame:
    """Return `(row, licence, similarity, licences)` for each file with a passage that matches a template."""
    other_passages = parsed_files.select(
        "row", F.explode("passages.other").alias("wording")
    )
    candidates = _build_paragraph_spans(parsed_files, max_term_offset).unionByName(
        other_passages, allowMissingColumns=True
    )
    passages = candidates.withColumn("passage", F.unhex(F.md5("wording")))
    terms = _compute_term_frequencies(
        passages.drop("row", "run").dropDuplicates(["passage"]), "wording"
    )
    # The vectors are safe to broadcast: their size depends on the caller's templates, not on the input files.
    with_idf = terms.join(
        F.broadcast(template_vectors.select("term", "rarity").distinct()),
        "term",
        "left",
    )
    passage_vectors = with_idf.select(
        "passage",
        "term",
        (F.col("frequency") * F.coalesce("rarity", F.lit(1.0))).alias("weight"),
    )
    norms = passage_vectors.groupBy("passage").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    shared_terms = passage_vectors.join(F.broadcast(template_vectors), "term").groupBy(
        "passage", "template", "licence"
    )
    dot_products = shared_terms.agg(
        F.sum(F.col("weight") * F.col("unit_weight")).alias("product")
    ).join(norms, "passage")
    matches = dot_products.withColumn(
        "similarity", F.round(F.col("product") / F.col("norm"), 9)
    )
    match = F.struct("licence", "similarity", F.round("product", 9).alias("evidence"))
    best_per_passage = (
        matches.filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(
            F.min_by(
                match, F.struct(-F.col("similarity"), "licence", "template")
            ).alias("match")
        )
    )
    sort_key = F.struct(
        F.col("match.licence") == RIGHTS_RESERVED, -F.col("match.evidence"), "match"
    )
    file_matches = _select_best_spans(
        skew_join(
            passages.select("row", "run", "passage"), best_per_passage, ["passage"]
        ),
        max_term_offset,
    )
    is_confident = (F.col("match.similarity") >= _MIN_ADDITIONAL_MATCH_SIMILARITY) & (
        F.col("match.licence") != RIGHTS_RESERVED
    )
    confident_licences = F.collect_set(
        F.when(is_confident & ~F.col("is_borrowed"), F.col("match.licence"))
    )
    best_per_file = file_matches.groupBy("row").agg(
        F.min_by("match", sort_key).alias("best"), confident_licences.alias("sure")
    )
    licences = F.sort_array(F.array_union(F.array("best.licence"), "sure"))
    return best_per_file.select(
        "row", "best.licence", "best.similarity", licences.alias("licences")
    )


def _select_best_spans(matches: DataFrame, max_term_offset: int) -> DataFrame:
    """Drop matched spans that overlap a span with higher similarity to the same licence.

    `is_borrowed` flags spans that overlap a high-confidence match for another licence with a higher
    evidence score. For example, the end of one BSD-3-Clause text and the start of the next contain
    exactly the words of BSD-2-Clause, which would be a false positive.
    """
    span, match = F.col("run"), F.col("match")
    neighbour_window = (
        Window.partitionBy("row")
        .orderBy(span["first"])
        .rangeBetween(-max_term_offset, max_term_offset)
    )
    neighbours = F.collect_list(
        F.when(span.isNotNull(), F.struct("run.*", "match.*"))
    ).over(neighbour_window)
    overlapping = F.filter(
        "near",
        lambda other: (other["first"] <= span["last"])
        & (other["last"] >= span["first"]),
    )

    def is_better_same_licence(other: Column) -> Column:
        return (other["licence"] == match["licence"]) & (
            other["similarity"] > match["similarity"]
        )

    def is_stronger_other_licence(other: Column) -> Column:
        is_stronger = (other["similarity"] >= _MIN_ADDITIONAL_MATCH_SIMILARITY) & (
            other["evidence"] > match["evidence"]
        )
        return (other["licence"] != match["licence"]) & is_stronger

    best_spans = matches.withColumn("near", neighbours).filter(
        ~F.exists(overlapping, is_better_same_licence)
    )
    return best_spans.select(
        "row",
        "match",
        F.exists(overlapping, is_stronger_other_licence).alias("is_borrowed"),
    )


def _resolve_inherited_licences(file_licences: DataFrame) -> DataFrame:
    """Return `(folder, inherited)` with the match from the nearest licence file in or above each folder, if any."""
    sort_key = F.struct(
        F.col("licence") == RIGHTS_RESERVED,
        -F.coalesce("similarity", F.lit(0.0)),
        "licence",
        "path",
    )
    exploded = file_licences.filter("is_licence_file").withColumn(
        "named", F.explode("licences")
    )
    best_match = F.min_by(_licence_match_struct(), sort_key).withField(
        "licences", F.sort_array(F.collect_set("named"))
    )
    folder_licences = exploded.groupBy(F.col("folder").alias("ancestor")).agg(
        best_match.alias("finding")
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    folders = (
        file_licences.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    ancestor_matches = skew_join(folders, folder_licences, ["ancestor"])
    return ancestor_matches.groupBy("folder").agg(
        F.max_by("finding", F.size("ancestor")).alias("inherited")
    )
