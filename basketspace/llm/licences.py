"""Detect the licence of every file in a directory tree using only built-in DataFrame functions.

Headers and licence files are matched against templates by the cosine similarity of sparse TF-IDF
vectors over unigrams and bigrams. A file without its own notice inherits from the licence file in
its nearest ancestor directory. Each distinct passage is scored once and each directory is resolved
once, however many files share them.

Candidate passages include every line and every pair of consecutive lines. Two upper bounds on the
cosine similarity, both derived from the templates, prune impossible matches before the shuffle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from basketspace.functions.skew import prepare_for_skew_join
from basketspace.llm.corpus import document_id, text_or_empty
from basketspace.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from basketspace.sources.workspace import materialize

MIN_SIMILARITY = 0.5
# Patterns for lowercased text: a line of a longer legal notice, a licence file name, and a word.
LEGAL_LINE_PATTERN = (
    r"licen[cs]|copyright|rights reserved|permission|redistribut|warrant|unencumbered"
)
LICENCE_FILE_PATTERN = (
    r"(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.\p{N}+)?"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence for each row of ``doc_id``, ``path`` (with forward slashes) and ``text``.

    Returns ``doc_id``, ``path``, ``licence``, its ``similarity`` to a template, the ``licence_path``
    where it was found, and ``origin``: ``header``, ``licence_file``, ``inherited`` or ``none``.
    A notice may appear anywhere in the text. If a file or directory has several matches, any
    licence takes precedence over "all rights reserved", followed by highest similarity and then
    ascending licence name.

    Each input row produces one output row; rows with the same id and path count as one file. A file
    with null or empty text can only inherit a licence. Rows with a null path neither inherit nor
    propagate one.
    """
    files = files.select(
        document_id(), col("path").cast("string").alias("path"), text_or_empty()
    )
    vectors = _template_vectors(files.sparkSession, templates)
    passages = materialize(
        _extract_passages(
            files, _PassagePrefilter(vectors, len(templates), min_similarity)
        )
    )
    matches = _match_templates(passages, vectors, min_similarity)
    file_matches = passages.drop("passage").join(
        prepare_for_skew_join(matches), "digest"
    )
    file_matches = file_matches.withColumn(
        "match", col("match").withField("path", col("path"))
    )
    direct_matches = materialize(
        file_matches.groupBy("doc_id", "path").agg(F.min("match").alias("own"))
    )

    key = struct("doc_id", "path").alias("file")
    file_dirs = files.select(key, _directory_parts().alias("directory"))
    resolved = file_dirs.join(
        prepare_for_skew_join(_inherit_directory_licences(file_dirs, direct_matches)),
        "directory",
        "left",
    )
    resolved = resolved.join(direct_matches.select(key, "own"), "file", "left")
    match = coalesce("own", "inherited")
    origin = (
        when(match.isNull(), "none")
        .when(col("own").isNull(), "inherited")
        .when(_is_licence_file(col("file.path")), "licence_file")
        .otherwise("header")
    )
    return resolved.select(
        "file.*",
        match["licence"].alias("licence"),
        (-match["negated_similarity"]).alias("similarity"),
        match["path"].alias("licence_path"),
        origin.alias("origin"),
    )


def _is_licence_file(path: Column) -> Column:
    return lower(path).rlike(LICENCE_FILE_PATTERN)


def _directory_parts() -> Column:
    """Return the directory components of ``path`` as an array."""
    parts = split(regexp_replace("path", "[^/]+$", ""), "/")
    return F.filter(parts, lambda name: ~name.isin("", "."))


class _PassagePrefilter:
    """Row-level filters, built from the template terms, that prune passages that cannot match."""

    def __init__(self, vectors: DataFrame, num_templates: int, min_similarity: float):
        # The tolerance accounts for rounding of the similarity scores.
        self._least = max(min_similarity - 1e-6, 0)
        self._zeros = [0.0] * num_templates
        self._masses, self._gains = defaultdict(self._zeros.copy), defaultdict(
            self._zeros.copy
        )
        self._phrases = set()
        for term, idf, postings in vectors.collect():
            for template, _, weight in postings:
                self._masses[max(term.split(), key=len)][template] += weight * weight
                self._gains[term][template] = idf * weight
                if " " in term or weight > 1 - 1e-9:
                    self._phrases.add(term)

    def key_words(self) -> list[str]:
        """Return keywords, at least one of which a passage needs to reach the threshold.

        The remaining words carry too little weight even when combined. Short words are the most
        common, so they are excluded first.
        """
        excluded_mass, keywords = self._zeros, []
        for word in sorted(self._masses, key=lambda word: (len(word), word)):
            sums = [a + b for a, b in zip(excluded_mass, self._masses[word])]
            if max(sums) < self._least**2:
                excluded_mass = sums
            else:
                keywords.append(word)
        return keywords

    def shares_a_phrase(self, terms: Column) -> Column:
        """Check whether any term is a template bigram or the only word of a template."""
        return exists(terms, lambda term: term.isin(sorted(self._phrases)))

    def covers_a_template(self, words: Column) -> Column:
        """Check whether ``words`` cover enough of any template's weight to reach the threshold.

        The squared cosine is at most the sum of the template's squared weights on shared terms.
        A bigram's weight is attributed to its longer word, which is present whenever the bigram is.
        """
        if not self._least:
            return lit(True)
        mass = self._largest_sum(self._masses, words, lambda _: lit(1.0))
        return exists(words, lambda word: word.isin(self.key_words())) & (
            mass >= self._least**2
        )

    def telling_words(self, line: Column) -> Column:
        """Return the distinct words of a line that count towards :meth:`covers_a_template`."""
        return array_distinct(
            F.filter(_words(line), lambda word: word.isin(list(self._masses)))
        )

    def known_terms(self, words: Column) -> Column:
        """Return the unigrams and bigrams found in any template, without building every bigram."""
        template_terms = list(self._gains)
        bigram_prefixes = sorted(
            {term.split()[0] for term in template_terms if " " in term}
        )

        def build_bigram(word: Column, i: Column) -> Column:
            return when(
                word.isin(bigram_prefixes), concat(word, lit(" "), get(words, i + 1))
            )

        return F.filter(
            concat(words, transform(words, build_bigram)),
            lambda term: term.isin(template_terms),
        )

    def gain(self, terms: Column) -> Column:
        """Return a passage's maximum dot product with any template, from its :meth:`known_terms`."""

        def tf(term: Column) -> Column:
            return 1 + log(size(terms) - size(array_remove(terms, term)))

        return self._largest_sum(self._gains, terms, tf)

    def may_match(self, dot_product: Column, num_distinct_terms: Column) -> Column:
        """Check whether the cosine upper bound implied by ``dot_product`` reaches the threshold.

        Term weights are at least 1, so the term count is a lower bound on the squared passage norm.
        """
        return dot_product * dot_product >= self._least**2 * num_distinct_terms

    def _largest_sum(
        self,
        table: Mapping[str, list[float]],
        keys: Column,
        weight_fn: Callable[[Column], Column],
    ) -> Column:
        """Return the largest element of the weighted sum of table rows for the distinct ``keys``."""
        # The lookup is a linear search, so put short keys, the most common ones, first.
        sorted_keys = sorted(table, key=len)
        key_array = from_json(lit(json.dumps(sorted_keys)), "array<string>")
        rows = from_json(
            lit(json.dumps([table[k] for k in sorted_keys])), "array<array<double>>"
        )

        def lookup_entry(key: Column) -> Column:
            row = get(rows, array_position(key_array, key).cast("int") - 1)
            return struct(row.alias("row"), weight_fn(key).alias("factor"))

        def add_weighted_row(acc: Column, entry: Column) -> Column:
            return zip_with(acc, entry["row"], lambda a, b: a + b * entry["factor"])

        entries = transform(array_distinct(keys), lookup_entry)
        return array_max(aggregate(entries, lit(self._zeros), add_weighted_row))


def _extract_passages(files: DataFrame, prefilter: _PassagePrefilter) -> DataFrame:
    """Extract candidate passages: lines, line pairs, legal text blocks and whole licence files."""
    text = col("text")
    lines = col("lines")
    words = col("words")
    legal, starts = col("legal"), col("starts")
    legal_line_indices = transform(
        lines, lambda line, i: when(line.rlike(LEGAL_LINE_PATTERN), i)
    )
    first = array_min(legal)
    last = array_max(legal)

    def get_candidate_start(_: Column, i: Column) -> Column:
        return when(prefilter.covers_a_template(flatten(F.slice(words, i + 1, 2))), i)

    passages = concat(
        transform(starts, lambda i: lines[i]),
        transform(starts, lambda i: concat_ws(" ", lines[i], get(lines, i + 1))),
        array(array_join(F.slice(lines, first + 1, last - first + 2), " ")),
        array(when(_is_licence_file(col("path")), text)),
    )
    # Unigram-only matches need legal context, so the German word "mit" alone does not match MIT.
    has_legal_context = _is_licence_file(col("path")) | col("col").rlike(
        LEGAL_LINE_PATTERN
    )

    def is_candidate(words: Column, known_terms: Column, dot_product: Column) -> Column:
        # Run the cheap checks first. Every distinct word except the last starts a distinct bigram.
        return (
            prefilter.may_match(dot_product, 2 * size(array_distinct(words)) - 1)
            & (prefilter.shares_a_phrase(known_terms) | has_legal_context)
            & prefilter.may_match(
                dot_product, size(array_distinct(_extract_terms(words)))
            )
        )

    def passes_prefilter(words: Column) -> Column:
        return _bind_and_test(
            prefilter.known_terms(words),
            lambda terms: _bind_and_test(
                prefilter.gain(terms),
                lambda dot_product: is_candidate(words, terms, dot_product),
            ),
        )

    return (
        files.withColumn("text", lower(text))
        .withColumn("lines", split(text, "\n"))
        .withColumn("words", transform(lines, prefilter.telling_words))
        .withColumn("legal", array_compact(legal_line_indices))
        .withColumn("starts", array_compact(transform(words, get_candidate_start)))
        .select("doc_id", "path", explode(array_distinct(array_compact(passages))))
        .filter(_bind_and_test(_words(col("col")), passes_prefilter))
        .select(
            "doc_id", "path", col("col").alias("passage"), sha1("col").alias("digest")
        )
    )


def _bind_and_test(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Apply ``predicate`` to ``value``, bound to a lambda variable so a filter evaluates it once."""
    return exists(array(value), predicate)


def _words(passage: Column) -> Column:
    normalized = regexp_replace(
        regexp_replace(passage, "licence", "license"), r"\.0\b", ""
    )
    return regexp_extract_all(normalized, lit(WORD_PATTERN), 0)


def _extract_terms(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each unigram and bigram in each lowercased ``passage``."""
    return (
        passages.select(*keys, _words(col("passage")).alias("words"))
        .select(*keys, explode(_extract_terms(col("words"))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of ``term``, ``idf`` and normalized template weights (``uses``)."""
    literals = array(*(array(lit(name), lit(text.lower())) for name, text in templates))
    rows = spark.range(1, numPartitions=1).select(posexplode(literals))
    rows = rows.select("pos", col("col")[0], col("col")[1])
    terms = _term_frequencies(
        rows.toDF("template", "licence", "passage"), "template", "licence"
    )
    idf = 1 + log(len(templates) / count("*").over(Window.partitionBy("term")))
    weighted = _normalized_tfidf(terms.withColumn("idf", idf), "template")
    postings = collect_list(struct("template", "licence", col("weight").alias("share")))
    return weighted.groupBy("term", "idf").agg(postings.alias("uses"))


def _normalized_tfidf(terms: DataFrame, key: str) -> DataFrame:
    """Add TF-IDF weights, L2-normalized per ``key``. Terms in no template get the minimum IDF, 1."""
    weight = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return terms.withColumn("weight", weight / norm)


def _match_templates(
    passages: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each ``digest``, as a struct that sorts better matches first."""
    unique_passages = passages.select("digest", "passage").dropDuplicates(["digest"])
    # Safe to broadcast: the vectors depend only on the templates, not on the input data.
    terms = _term_frequencies(unique_passages, "digest").join(
        broadcast(vectors), "term", "left"
    )
    weight_pairs = _normalized_tfidf(terms, "digest").select(
        "digest", "weight", inline("uses")
    )
    cosine = F.round(F.sum(col("weight") * col("share")), 9).alias("similarity")
    similarities = weight_pairs.groupBy("digest", "template", "licence").agg(cosine)
    match = struct(
        (col("licence") == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-col("similarity")).alias("negated_similarity"),
        "licence",
    )
    candidates = similarities.filter(col("similarity") >= min_similarity)
    return candidates.groupBy("digest").agg(F.min(match).alias("match"))


def _inherit_directory_licences(
    file_dirs: DataFrame, direct_matches: DataFrame
) -> DataFrame:
    """Return the match each ``directory`` inherits from the nearest licence file in or above it."""
    licence_files = direct_matches.filter(_is_licence_file(col("path")))
    declared_licences = licence_files.groupBy(_directory_parts().alias("ancestor")).agg(
        F.min("own").alias("own")
    )
    depth = explode(sequence(lit(0), size("directory"))).alias("depth")
    depths = (
        file_dirs.select("directory").dropna().distinct().select("directory", depth)
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    by_directory = ancestors.join(
        prepare_for_skew_join(declared_licences), "ancestor"
    ).groupBy("directory")
    return by_directory.agg(max_by("own", "depth").alias("inherited"))
