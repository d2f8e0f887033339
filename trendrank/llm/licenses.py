"""Detect the licence of each file in a code or document corpus.

A file's *notice* is its full text if it is a licence file, and otherwise its header: all lines
containing licensing keywords, anywhere in the file. Distinct notices are matched to templates by
cosine similarity of sparse TF-IDF vectors over unigrams and bigrams. A licence file's *title* (its
first two non-blank lines) is also matched, since long licences score poorly against short
templates. A file with no recognised notice inherits from the nearest ancestor directory that
contains a licence file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.llm.expressions import let
from trendrank.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from trendrank.operators.joins import broadcast_if_small
from trendrank.sources.inputs import create_literal_table
from trendrank.sources.scratch import materialize

# Assigned to licence files that match no template. Still overrides licences in parent directories.
UNRECOGNISED = "NOASSERTION"

MIN_COSINE = 0.5

# Titles need a stricter threshold because they differ by only a few words between versions.
MIN_TITLE_COSINE = 0.9

_LICENSE_FILE = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.[0-9]+)?)?(\.(txt|md|rst))?$"
)
_TITLE = r"\A(?:\s*+[^\n]++){1,2}"
_LICENSE_KEYWORD_PATTERN = (
    "(?i)licen[cs]|rights reserved|permission|warrant|redistribut|under cc"
)
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)copyright *(\(c\)|©|[0-9]{4}).*?(?=all rights|licen[cs]|released|$)"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the ``license`` of each row of ``files`` (``file_id``, ``repo``, ``path``, ``text``).

    ``origin`` is ``license_file``, ``header``, ``directory``, or null if the licence is null.
    ``cosine`` is the score of the file's own match, and ``inherited_from`` is the source directory
    (empty for the root). ``templates`` (``license``, ``text``) replaces the built-in templates,
    for example with the full texts of additional licences.

    Ties are broken by licence name, and any licence takes precedence over "all rights reserved".
    Multiple licences in a directory are combined as "A AND B". Texts are not truncated, and a null
    or empty text has no notice. A file with a null repo or path neither inherits nor propagates a
    licence. Duplicate rows are kept, other columns are ignored, and empty input returns no rows.
    """
    if templates is None:
        templates = create_literal_table(
            files.sparkSession, TEMPLATES, "license string, text string"
        )
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = (
        F.try_element_at(parts, F.lit(-1)).rlike(_LICENSE_FILE).eqNullSafe(True)
    )
    notice = F.when(is_license_file, F.col("text")).otherwise(
        _extract_header(F.col("text"))
    )
    title = F.when(is_license_file, F.regexp_extract("text", _TITLE, 0))
    parsed_files = materialize(
        files.select(
            "file_id",
            "repo",
            "path",
            F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            _normalise_notice(notice).alias("notice"),
            _normalise_notice(title).alias("title"),
        ).withColumn("notice_id", F.md5(F.concat_ws("\n", "title", "notice")))
    )

    has_notice = F.coalesce("notice", F.lit("")) != ""
    with_notice = parsed_files.filter(has_notice)
    without_notice = parsed_files.filter(~has_notice)
    # Materialize both aggregates so Spark can split joins skewed by a common notice or directory.
    matches = materialize(_best_matches(with_notice, templates, min_cosine))
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
    file_licenses = (
        materialize(
            with_notice.drop("notice", "title").join(matches, "notice_id", "left")
        )
        .unionByName(without_notice.drop("notice", "title"), allowMissingColumns=True)
        .withColumn("license", F.coalesce("license", fallback_license))
    )

    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.isnotnull("license"), "header")
        .when(F.isnotnull("nearest"), "directory")
    )
    return file_licenses.join(
        materialize(_nearest_licenses(file_licenses)), ["repo", "directory"], "left"
    ).select(
        "file_id",
        "repo",
        "path",
        F.coalesce("license", "nearest.license").alias("license"),
        origin.alias("origin"),
        "cosine",
        F.when(F.isnull("license"), F.col("nearest.ancestor")).alias("inherited_from"),
    )


def _extract_header(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_LICENSE_KEYWORD_PATTERN)
    )
    return F.array_join(lines, "\n")


def _normalise_notice(notice: Column) -> Column:
    """Lowercase a notice, strip copyright holders, and keep only words and version numbers."""
    stripped = F.regexp_replace(F.lower(notice), _COPYRIGHT_HOLDER_PATTERN, "")
    return F.array_join(
        F.regexp_extract_all(stripped, F.lit(r"[a-z0-9]++(?:\.[0-9]++)?"), 0), " "
    )


def _term_frequencies(notices: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in a notice."""

    def extract_terms(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.transform(
            next_words, lambda word, index: F.concat_ws(" ", words[index], word)
        )
        return F.concat(words, bigrams)

    distinct = notices.select(*keys, "notice").distinct()
    exploded = distinct.select(
        *keys, F.explode(let(F.split("notice", " "), extract_terms)).alias("term")
    )
    return exploded.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index with each term's ``idf`` and L2-normalised weight per template.

    IDF is computed over licences rather than files, so it measures how well a term distinguishes
    licences, and a file's result does not depend on the rest of the corpus.
    """
    variants = F.array(
        _normalise_notice(F.col("text")),
        _normalise_notice(_extract_header(F.col("text"))),
    )
    notices = templates.select("license", F.explode(variants).alias("notice")).dropna()
    keyed = notices.filter("notice != ''").withColumn(
        "template", F.xxhash64("license", "notice")
    )
    term_freqs = materialize(_term_frequencies(keyed, "license", "template"))

    n_licenses = term_freqs.select("license").distinct().count()
    idf = 1 + F.log(n_licenses / F.size(F.collect_set("license")))
    weighted = term_freqs.join(term_freqs.groupBy("term").agg(idf.alias("idf")), "term")
    norms = weighted.groupBy("template").agg(
        F.expr("sqrt(sum(pow(tf * idf, 2))) AS norm")
    )
    posting = F.struct("license", "template", F.expr("tf * idf / norm AS weight"))
    by_term = weighted.join(norms, "template").groupBy("term", "idf")
    return broadcast_if_small(
        by_term.agg(F.collect_list(posting).alias("postings")), term_freqs.count()
    )


def _best_matches(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine`` for each distinct notice meeting the threshold."""
    variants = F.expr(
        "stack(2, false, notice, true, nullif(title, '')) AS (is_title, notice)"
    )
    keys = ["notice_id", "is_title"]
    weights = (
        _term_frequencies(notices.select("notice_id", variants).dropna(), *keys)
        .join(_build_template_index(templates), "term", "left")
        .withColumn("own", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    )
    norms = weights.groupBy(*keys).agg(F.expr("sqrt(sum(own * own)) AS norm"))
    threshold = F.when(F.col("is_title"), max(min_cosine, MIN_TITLE_COSINE)).otherwise(
        min_cosine
    )
    similarities = (
        weights.select(*keys, "own", F.inline("postings"))
        .groupBy(*keys, "license", "template")
        .agg(F.expr("sum(own * weight) AS product"))
        .join(norms, keys)
        .withColumn("cosine", F.expr("round(product / norm, 6)"))
        .filter(F.col("cosine") >= threshold)
    )
    best = F.min(
        F.struct(
            F.col("license") == ALL_RIGHTS_RESERVED,
            -F.col("cosine"),
            "license",
            "cosine",
        )
    )
    matches = similarities.groupBy("notice_id").agg(best.alias("best"))
    return matches.select("notice_id", "best.license", "best.cosine")


def _nearest_licenses(files: DataFrame) -> DataFrame:
    """Find each directory's ``nearest`` ancestor with licence files, including itself."""
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy("repo", F.array_join("directory", "/").alias("ancestor"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("license")), " AND ").alias(
                "license"
            )
        )
    )
    depths = F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    ancestors = (
        files.select("repo", "directory")
        .dropna()
        .distinct()
        .select("*", depths)
        .withColumn(
            "ancestor", F.array_join(F.slice("directory", 1, F.col("depth")), "/")
        )
    )
    nearest = F.max(F.struct("depth", "ancestor", "license")).alias("nearest")
    return (
        ancestors.join(directory_licenses, ["repo", "ancestor"])
        .groupBy("repo", "directory")
        .agg(nearest)
    )
