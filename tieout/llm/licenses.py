"""Detect licences by sparse TF-IDF cosine similarity to templates, falling back to the nearest ancestor licence file.

Each file is split into passages: its header (the full text for a licence file) and every paragraph, line and
sentence, since notices can also appear in footers. Tasks convert passages to sparse vectors and drop those
that cannot reach the threshold; a join with the template vectors then computes the cosine similarities.
IDF is computed over the licences rather than the corpus, so a match does not depend on the other files.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import run_offsets, run_indices
from tieout.llm.license_texts import TEMPLATES
from tieout.llm.text import NOT_ALPHANUMERIC, rebatch_by_size, split_words
from tieout.operators.skew import lookup_join
from tieout.storage.scratch import frees_scratch, materialize

SIMILARITY_THRESHOLD = 0.8

# Inherited from a licence file that matches no template, to avoid falling back to a parent directory's licence.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(\A|/)((un)?licen[cs]e|copying|copyright)([-_][^/]*|\.(txt|md|rst|lesser|lib))?\z"
_COMMENT_OR_BLANK_PATTERN = r"^\s*(#|//|/\*|\*|--|;|%|<!--|$)"

# Single-term matches cause false positives even for rare terms: "mit" is also a German word.
_MIN_SHARED_TERMS = 2


class _Vocabulary(NamedTuple):
    """Template terms and their weights. The NumPy arrays have an extra last entry for out-of-vocabulary words."""

    terms: pa.Array
    idf: np.ndarray
    highest_weight: np.ndarray


@frees_scratch
def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Resolve each file's licence from its ``doc_id``, slash-separated ``path`` and ``text``.

    Returns ``doc_id``, ``path``, the effective ``license``, the ``license_path`` of the file that declares it,
    and the columns of ``detect_declared_licenses``. A file's own declaration takes precedence over the licence
    file in the nearest enclosing directory. Ties within a directory prefer a recognised licence, then the first path.

    The licence is null if none is declared. Null and empty texts declare no licence, and null paths inherit none.
    Each input row produces one output row. Rows with the same id share their matches, and null ids have no matches.
    """
    declared_licenses = detect_declared_licenses(files, templates, similarity)
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    directory = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    file_metadata = files.select("doc_id", "path", directory.alias("directory"))
    file_metadata = materialize(
        lookup_join(file_metadata, declared_licenses, ["doc_id"]), "files"
    )

    grant = F.struct(
        F.isnull("own_license"),
        "path",
        F.coalesce("own_license", F.lit(UNKNOWN_LICENSE)).alias("license"),
    )
    license_files = file_metadata.filter(_is_license_file()).withColumnRenamed(
        "directory", "ancestor"
    )
    directory_licenses = license_files.groupBy("ancestor").agg(
        F.min(grant).alias("grant")
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directory_ancestors = (
        file_metadata.select("directory")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    inherited_licenses = lookup_join(
        directory_ancestors, directory_licenses, ["ancestor"], "inner"
    ).groupBy("directory")
    inherited_licenses = inherited_licenses.agg(
        F.max_by("grant", F.size("ancestor")).alias("grant")
    )

    return lookup_join(
        file_metadata, inherited_licenses, ["directory"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "path",
        F.coalesce("own_license", "grant.license").alias("license"),
        F.when(F.isnotnull("own_license"), F.col("path"))
        .otherwise(F.col("grant.path"))
        .alias("license_path"),
        "own_license",
        "similarity",
        F.coalesce("all_licenses", F.array()).alias("all_licenses"),
    )


def detect_declared_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``own_license``, its ``similarity`` and ``all_licenses`` for files that declare a licence.

    Each passage is matched to its most similar template, with ties broken by licence name. ``own_license`` comes from
    the passage with the highest cosine times shared term count, so a full grant outranks "All rights reserved".
    """
    vocabulary, template_vectors = _vectorize_templates(templates)

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield from _vectorize_passages(batch, vocabulary, similarity)

    is_license_file = _is_license_file().alias("is_whole")
    texts = files.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), is_license_file
    )
    passages = texts.mapInArrow(
        vectorize_batches, "doc_id long, terms array<int>, weights array<double>"
    )
    passages = materialize(
        passages.withColumn("passage", F.xxhash64("terms", "weights")), "passages"
    )
    # The same notice appears in many files, so deduplicate before scoring.
    distinct_vectors = passages.drop("doc_id").distinct()
    term_weights = distinct_vectors.select(
        "passage", F.inline(F.arrays_zip("terms", "weights"))
    )
    cosines = (
        term_weights.join(
            F.broadcast(files.sparkSession.createDataFrame(template_vectors)),
            F.col("terms") == F.col("term"),
        )
        .groupBy("passage", "template", "license")
        .agg(
            F.round(F.sum(F.col("weights") * F.col("weight")), 9).alias("cosine"),
            F.count("*").alias("shared"),
        )
        .filter(
            (F.col("cosine") >= similarity) & (F.col("shared") >= _MIN_SHARED_TERMS)
        )
    )
    best_template = F.min(
        F.struct(-F.col("cosine"), "license", "cosine", "shared")
    ).alias("closest")
    passage_licenses = (
        cosines.groupBy("passage").agg(best_template).select("passage", "closest.*")
    )
    matches = lookup_join(
        passages, passage_licenses, ["passage"], "inner", spread_by=["doc_id"]
    )
    best_match = F.min(
        F.struct(-F.col("cosine") * F.col("shared"), "license", "cosine")
    )
    return matches.groupBy("doc_id").agg(
        best_match["license"].alias("own_license"),
        best_match["cosine"].alias("similarity"),
        F.sort_array(F.collect_set("license")).alias("all_licenses"),
    )


def _is_license_file() -> Column:
    return F.coalesce(F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False))


def _vectorize_templates(
    templates: Mapping[str, Sequence[str]],
) -> tuple[_Vocabulary, pa.Table]:
    """Return the vocabulary and ``(template, license, term, weight)`` rows, adding an SPDX tag template per licence."""
    labeled_texts = [
        (name, text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    words = split_words(
        pa.array([text for _, text in labeled_texts], pa.string()), NOT_ALPHANUMERIC
    )
    template_ids, term_ids, tf = _compute_term_frequencies(
        run_indices(words.counts), words.codes
    )
    licenses = [labeled_texts[template_id][0] for template_id in template_ids]
    license_counts = Counter(code for code, _ in set(zip(term_ids.tolist(), licenses)))
    idf = 1 + np.log(
        len(templates)
        / np.array(
            [license_counts[code] or 1 for code in range(len(words.vocabulary) + 1)]
        )
    )
    weights = _l2_normalize(template_ids, tf * idf[term_ids])
    max_weights = np.zeros(len(idf))
    np.maximum.at(max_weights, term_ids, weights)
    vectors = pa.table(
        {
            "template": template_ids,
            "license": licenses,
            "term": term_ids.astype(np.int32),
            "weight": weights,
        }
    )
    return _Vocabulary(words.vocabulary, idf, max_weights), vectors


def _vectorize_passages(
    files: pa.RecordBatch, vocabulary: _Vocabulary, similarity: float
) -> Iterator[pa.RecordBatch]:
    lines = pc.split_pattern(files["text"].fill_null(""), "\n")
    sentences = pc.split_pattern(lines.flatten(), ". ")
    words = split_words(sentences.flatten(), NOT_ALPHANUMERIC)
    code_to_term = (
        pc.index_in(words.vocabulary, vocabulary.terms).fill_null(-1).to_numpy()
    )

    line_counts = lines.value_lengths().to_numpy()
    line_to_file = run_indices(line_counts)
    first_lines = run_offsets(line_counts)[:-1]
    word_to_sentence = run_indices(words.counts)
    word_to_line = run_indices(sentences.value_lengths().to_numpy())[word_to_sentence]
    word_to_file = line_to_file[word_to_line]
    line_to_paragraph = (
        np.cumsum(np.bincount(word_to_line, minlength=len(sentences)) == 0)
        + line_to_file
    )
    code_line_offsets = run_offsets(
        ~pc.match_substring_regex(lines.flatten(), _COMMENT_OR_BLANK_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    is_license_file = files["is_whole"].to_numpy(zero_copy_only=False)
    in_header = (
        (code_line_offsets[1:] == code_line_offsets[first_lines][line_to_file])
        | is_license_file[line_to_file]
    )[word_to_line]

    all_words = slice(None)
    for word_to_passage, word_filter in (
        (word_to_sentence, all_words),
        (word_to_line, all_words),
        (line_to_paragraph[word_to_line], all_words),
        (word_to_file, in_header),
    ):
        passage_ids, codes, tf = _compute_term_frequencies(
            word_to_passage[word_filter], words.codes[word_filter]
        )
        term_ids = code_to_term[codes]
        weights = _l2_normalize(passage_ids, tf * vocabulary.idf[term_ids])
        passage_ids, term_ids, weights = (
            passage_ids[term_ids >= 0],
            term_ids[term_ids >= 0],
            weights[term_ids >= 0],
        )
        # Cauchy-Schwarz over the shared terms gives an upper bound on the squared cosine with any template.
        max_squared_norms = np.minimum(
            np.bincount(passage_ids, vocabulary.highest_weight[term_ids] ** 2), 1
        )
        upper_bounds = np.bincount(passage_ids, weights**2) * max_squared_norms
        is_candidate = upper_bounds[passage_ids] >= similarity**2 - 1e-9
        candidate_ids, term_counts = np.unique(
            passage_ids[is_candidate], return_counts=True
        )
        yield pa.record_batch(
            {
                "doc_id": files["doc_id"].take(
                    word_to_file[np.searchsorted(word_to_passage, candidate_ids)]
                ),
                "terms": pa.ListArray.from_arrays(
                    run_offsets(term_counts), term_ids[is_candidate]
                ),
                "weights": pa.ListArray.from_arrays(
                    run_offsets(term_counts), weights[is_candidate]
                ),
            }
        )


def _compute_term_frequencies(
    passage_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (passage, word) pair with its sublinear term frequency, ``1 + log(count)``."""
    pair_keys, counts = np.unique(passage_ids << 32 | codes, return_counts=True)
    return pair_keys >> 32, pair_keys & 0xFFFFFFFF, 1 + np.log(counts)


def _l2_normalize(passage_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(passage_ids, weights**2))[passage_ids]
