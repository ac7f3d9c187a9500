"""Toxicity scoring based on exact and fuzzy lexicon matches and the context around each match."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from hushgate.llm.arrays import (
    build_list_array,
    expand_ranges,
    is_run_start,
    build_struct_array,
    to_list,
)
from hushgate.llm.frames import (
    sample_labelled_texts,
    map_texts,
    iter_text_chunks,
    flatten_struct,
)
from hushgate.llm.lexicon_trie import LexiconTrie
from hushgate.llm.words import ALPHANUMERIC, WordBatch
from hushgate.sources.workspace import materialize, scratch_scope

# Common English insults that seed the lexicon. Training reweights them and adds terms in any language.
SEED_TERMS = (
    "asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron pathetic scum scumbag stupid worthless"
).split()
# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself du dich dir dein tu toi vous tú eres usted".split()
)
# Words that signal reported speech or discussion of a term, in the same languages.
REPORTING_WORDS = (
    "said says wrote called quoted word term insult slur sagte nannte wort dit traité mot dijo llamó palabra"
).split()
QUOTATION_MARKS = '"“”„«»'

# Hit strength multipliers: per edit, inside quotation marks, after a reporting word, and near a second-person word.
_PER_EDIT = 0.8
_QUOTED = 0.2
_REPORTED = 0.3
_ADDRESSED = 1.5
# Allow one edit for terms of 5+ letters, two for 9+, and so on. Shorter terms are too similar to unrelated words.
_LETTERS_PER_EDIT = 4
_REPEATED_CHAR_PATTERN = re.compile(r"(.)(?=\1)")
_IS_SYMBOL = np.array(
    [0x20 < byte < 0x7F and not ALPHANUMERIC[byte] for byte in range(256)]
)
_MIN_PRECISION = 0.6
_WORDS_PER_TRIE_SEARCH = 8192
_CHUNK_BYTES = 8 << 20

# The hit types are seed terms, learned terms, and misspelled learned terms. Each type yields two features: maximum
# hit strength and hit density. The prior weights, intercept first, apply unless the training data overrides them.
_NUM_CONTEXT_TYPES = 3
_PRIOR_WEIGHTS = np.array([-3.0, 6.0, 1.0, 3.0, 1.0, 1.0, 0.5])

_LABELS = ("clean", "toxic")
_WORD_COUNTS_SCHEMA = (
    "word string, clean bigint, toxic bigint, held_clean bigint, held_toxic bigint"
)
_HIT_TYPE = "struct<word: bigint, term: string, edits: bigint, context: double>"


class Lexicon:
    """Weighted terms, with an allowlist of words that are excluded from fuzzy matching."""

    def __init__(
        self,
        weights: Mapping[str, float],
        allowlist: Sequence[str],
        max_edits: int,
        window: int,
    ):
        self.terms = sorted(weights)
        edit_limits = np.array(
            [
                min((len(term) - 1) // _LETTERS_PER_EDIT, max_edits)
                for term in self.terms
            ],
            np.int64,
        )
        groups = {
            edits: np.flatnonzero(edit_limits == edits)
            for edits in set(edit_limits.tolist())
        }
        self._tries = [
            (edits, group, LexiconTrie([self.terms[i] for i in group]))
            for edits, group in groups.items()
        ]
        self._by_outline = {}
        for term_id, collapsed in enumerate(_collapse_repeated_chars(self.terms)):
            self._by_outline.setdefault(collapsed, []).append(term_id)
        self._weights = np.array([weights[term] for term in self.terms])
        self._learned = np.array([term not in SEED_TERMS for term in self.terms], bool)
        self._harmless = frozenset(allowlist)
        self._window = window

    def examine(self, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Return a feature vector and a list of hits for each text."""
        words = _tokenize(texts)
        vocab_ids, vocabulary = words.numbered()
        lower_vocab = _lowercase_vocabulary(vocabulary)
        hits, term_ids, edits = self._hits(words, vocab_ids, lower_vocab)
        text_ids = words.owners[hits]
        context = self._context(words, vocab_ids, lower_vocab, hits)

        strengths = self._weights[term_ids] * _PER_EDIT**edits * context
        indices = text_ids, self._learned[term_ids] * np.where(edits > 0, 2, 1)
        max_strength, total_strength = np.zeros((2, len(texts), _NUM_CONTEXT_TYPES))
        np.maximum.at(max_strength, indices, strengths)
        np.add.at(total_strength, indices, strengths)
        density = np.log1p(
            100 * total_strength / np.maximum(words.counts, 100)[:, None]
        )
        features = np.column_stack(
            (
                np.ones(len(texts)),
                np.dstack((max_strength, density)).reshape(len(texts), -1),
            )
        )
        terms = pa.array(self.terms, pa.string()).take(term_ids)
        hit_structs = build_struct_array(
            word=hits - words.offsets[text_ids],
            term=terms,
            edits=edits,
            context=context,
        )
        return features, build_list_array(text_ids, hit_structs, len(texts))

    def _hits(
        self, words: WordBatch, vocab_ids: np.ndarray, vocabulary: pa.Array
    ) -> np.ndarray:
        """Return the word position, term index and edit count of each hit, ordered by position.

        A hit that is split by symbols is reported at the position of its first part.
        """
        term_ids, edits = self._best_terms(to_list(vocabulary))
        hits = np.flatnonzero((term_ids >= 0)[vocab_ids])
        word_hits = np.stack((hits, term_ids[vocab_ids[hits]], edits[vocab_ids[hits]]))

        run_starts, run_lengths, joined = _find_symbol_joined_words(words)
        run_matches = np.stack(self._best_terms(to_list(joined.dictionary)))[
            :, joined.indices.to_numpy()
        ]
        run_ids, positions = expand_ranges(run_starts, run_lengths)
        is_new = run_matches[0] >= 0
        is_new[run_ids[term_ids[vocab_ids[positions]] == run_matches[0, run_ids]]] = (
            False
        )
        all_hits = np.hstack(
            (word_hits, np.vstack((run_starts, run_matches))[:, is_new])
        )
        return all_hits[:, np.argsort(all_hits[0], kind="stable")]

    def _matches(self, words: list[str]) -> np.ndarray:
        """Return the word index, term index and edit count of each match.

        Elongation (repeating letters) counts as one edit and is allowed for every term.
        """
        elongated = [
            (word_id, term_id, 1)
            for word_id, collapsed in enumerate(_collapse_repeated_chars(words))
            for term_id in self._by_outline.get(collapsed, ())
            if _is_subsequence(words[word_id], self.terms[term_id])
        ]
        matches = [np.array(elongated, np.int64).reshape(-1, 3).T]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for max_edits, group, trie in self._tries:
            candidate_ids = np.flatnonzero(
                lengths + max_edits > max_edits * _LETTERS_PER_EDIT
            )
            matched, term_ids, edits = trie.matches(
                [words[word_id] for word_id in candidate_ids.tolist()], max_edits
            )
            matches.append(np.stack((candidate_ids[matched], group[term_ids], edits)))
        return np.hstack(matches)

    def _best_terms(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none) and edit count. Ties go to the highest weight."""
        best_ids = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_TRIE_SEARCH):
            chunk = words[start : start + _WORDS_PER_TRIE_SEARCH]
            word_ids, term_ids, edits = self._matches(chunk)
            allows_fuzzy = np.array(
                [chunk[word_id] not in self._harmless for word_id in word_ids.tolist()],
                bool,
            )
            order = np.lexsort((-self._weights[term_ids], edits, word_ids))
            order = order[((edits == 0) | allows_fuzzy)[order]]
            best = order[is_run_start(word_ids[order])]
            best_ids[start + word_ids[best]], distances[start + word_ids[best]] = (
                term_ids[best],
                edits[best],
            )
        return best_ids, distances

    def _context(
        self,
        words: WordBatch,
        vocab_ids: np.ndarray,
        vocabulary: pa.Array,
        hits: np.ndarray,
    ) -> np.ndarray:
        """Return a strength multiplier for each hit based on its surrounding context, where 1 is neutral."""
        text_ids = words.owners[hits]
        start = np.maximum(hits - self._window, words.offsets[text_ids])
        end = np.minimum(hits + self._window + 1, words.offsets[text_ids + 1])

        def has_cue(
            cues: list[str], lower: np.ndarray, upper: np.ndarray
        ) -> np.ndarray:
            positions = np.flatnonzero(
                pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)[
                    vocab_ids
                ]
            )
            return np.searchsorted(positions, upper) > np.searchsorted(positions, lower)

        quote_offsets = np.flatnonzero(words.bytes == ord('"'))
        boundaries = (
            words.text_starts[text_ids],
            words.starts[hits],
            words.text_starts[text_ids + 1],
        )
        quotes_before, quotes_after = np.diff(
            np.searchsorted(quote_offsets, boundaries), axis=0
        )
        quoted = (quotes_before % 2 == 1) & (quotes_after > 0)
        reported = has_cue(REPORTING_WORDS, start, hits)
        addressed = has_cue(SECOND_PERSON_WORDS, start, end)
        return _QUOTED**quoted * _REPORTED**reported * _ADDRESSED**addressed


def _tokenize(texts: list[bytes]) -> WordBatch:
    for quote in QUOTATION_MARKS[1:]:
        texts = [
            text if text.isascii() else text.replace(quote.encode(), b'"')
            for text in texts
        ]
    return WordBatch(texts, ALPHANUMERIC)


def _lowercase_vocabulary(vocabulary: pa.Array) -> pa.Array:
    """Lowercase the words using Unicode rules. Invalid UTF-8 bytes become replacement characters."""
    joined = b" ".join([b"", *to_list(vocabulary)])
    return pa.array(joined.decode(errors="replace").lower().split(" ")[1:], pa.string())


def _find_symbol_joined_words(
    words: WordBatch,
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the start position, word count and lowercased text of each run of words separated only by symbols."""
    links = np.flatnonzero(
        _IS_SYMBOL[words.bytes[words.ends[:-1]]]
        & _IS_SYMBOL[words.bytes[words.starts[1:] - 1]]
    )
    gap_ids, byte_offsets = expand_ranges(
        words.ends[links], words.starts[links + 1] - words.ends[links]
    )
    links = np.delete(links, gap_ids[~_IS_SYMBOL[words.bytes[byte_offsets]]])
    first_words = np.setdiff1d(links, links + 1)
    last_words = np.setdiff1d(links + 1, links)
    spans = [
        words.bytes[start:end].tobytes()
        for start, end in zip(words.starts[first_words], words.ends[last_words])
    ]
    return (
        first_words,
        last_words - first_words + 1,
        _lowercase_vocabulary(pa.array(spans, pa.large_binary())).dictionary_encode(),
    )


def _collapse_repeated_chars(words: Sequence[str]) -> list[str]:
    """Collapse each run of a repeated character to a single character."""
    return _REPEATED_CHAR_PATTERN.sub("", "\n".join(["", *words])).split("\n")[1:]


def _is_subsequence(word: str, term: str) -> bool:
    remaining = iter(word)
    return all(character in remaining for character in term)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its features."""

    lexicon: Lexicon
    weights: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_harmless_words: int = 100_000,
    max_edits: int = 3,
    window: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the texts of a random sample of at most `max_examples` `labels` (`doc_id`, `toxic`: 0 or 1).

    The lexicon contains the seed terms and every word that occurs mostly in toxic texts, weighted by its smoothed
    precision. Its size is bounded only by the sample. The `max_harmless_words` most common words in clean texts are
    excluded from fuzzy matching. Feature weights are fitted on a held-out third of the sample, using a lexicon built
    from the other two thirds, so that they reflect how well terms generalize to unseen texts.

    A term allows one edit for every four letters after its first, up to `max_edits`, and always matches elongated
    spellings. Words separated only by symbols are also matched as a single word.

    Null labels and ids are ignored, and examples are deduplicated by text and label. Without labels, the model uses
    only the seed terms.
    """
    labels = labels.select("doc_id", (col("toxic") == 1).alias("label")).dropna()
    grouped = sample_labelled_texts(documents, labels, max_examples, seed).groupBy(
        "text", "label"
    )
    examples = grouped.agg(F.min("draw").alias("draw")).withColumn(
        "held", col("draw") % 3 == 0
    )

    def build_lexicon(counts: DataFrame) -> Lexicon:
        return Lexicon(
            *_select_terms_and_allowlist(counts, max_harmless_words), max_edits, window
        )

    with scratch_scope():
        partial_counts = examples.select("text", "label", "held").mapInArrow(
            _count_document_frequencies, _WORD_COUNTS_SCHEMA
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
            )
        )
        train_lexicon = build_lexicon(counts)
        full_lexicon = build_lexicon(
            counts.withColumns(
                {label: counts[label] + counts[f"held_{label}"] for label in _LABELS}
            )
        )

    def extract_features(texts: list[bytes]) -> pa.Array:
        return pa.array(list(train_lexicon.examine(texts)[0]), pa.list_(pa.float64()))

    holdout_df = examples.filter("held").select(
        "draw", "label", map_texts("text", extract_features, "array<double>").alias("x")
    )
    rows = holdout_df.orderBy(*holdout_df.columns).limit(max_examples).collect()
    features = np.array([row.x for row in rows]).reshape(len(rows), len(_PRIOR_WEIGHTS))
    return ToxicityModel(
        full_lexicon,
        _fit_logistic_regression(
            features, np.array([row.label for row in rows], float)
        ),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each word, by label and by training or holdout split."""
    count_columns = [*_LABELS, *(f"held_{label}" for label in _LABELS)]
    for batch in batches:
        label, is_holdout = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("label", "held")
        )
        column_ids = label + 2 * is_holdout
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            words = _tokenize(texts)
            vocab_ids, vocabulary = words.numbered()
            run_starts, _, joined = _find_symbol_joined_words(words)
            encoded = pa.concat_arrays(
                [_lowercase_vocabulary(vocabulary), joined.dictionary]
            ).dictionary_encode()
            vocab_ids = np.append(
                vocab_ids, len(vocabulary) + joined.indices.to_numpy()
            )
            text_ids = np.append(words.owners, words.owners[run_starts])
            pairs = np.sort(
                encoded.indices.to_numpy()[vocab_ids].astype(np.int64) * len(texts)
                + text_ids
            )
            pair_words, pair_texts = np.divmod(pairs[is_run_start(pairs)], len(texts))
            counts = np.bincount(
                pair_words * len(count_columns) + column_ids[pair_texts],
                minlength=len(encoded.dictionary) * len(count_columns),
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts.reshape(-1, len(count_columns)).T],
                ["word", *count_columns],
            )
            column_ids = column_ids[len(texts) :]


def _select_terms_and_allowlist(
    counts: DataFrame, max_allowlist_size: int
) -> tuple[dict, list[str]]:
    """Return the term weights and the allowlist.

    A term's weight is the smoothed fraction of the texts containing it that are toxic. Seed terms get a pseudocount
    of four toxic texts.
    """
    is_seed = col("word").isin(SEED_TERMS)
    toxic_count = col("toxic") + when(is_seed, 4).otherwise(0)
    weighted = counts.withColumn(
        "weight", toxic_count / (toxic_count + col("clean") + 1)
    )
    terms = weighted.filter(is_seed | (col("weight") >= _MIN_PRECISION))
    allowlist = (
        counts.filter("clean > toxic")
        .orderBy(desc("clean"), "word")
        .limit(max_allowlist_size)
        .select("word")
    )
    weights = dict.fromkeys(SEED_TERMS, 4 / 5) | dict(
        terms.select("word", "weight").collect()
    )
    return weights, to_list(allowlist.toArrow()["word"])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the MAP weights under a unit-variance Gaussian prior, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return log_loss.sum() + ((weights - _PRIOR_WEIGHTS) ** 2).sum() / 2

    weights, step = _PRIOR_WEIGHTS, np.inf
    while np.abs(step).max() > 1e-6:
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + weights - _PRIOR_WEIGHTS
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full `text` of each document. Adds these columns, replacing any with the same names:

    - `score`: the estimated probability that the text is toxic, from 0 to 1;
    - `hits`: for each match, the zero-based `word` position, the matched `term`, the number of `edits`, and a
      `context` multiplier, which is below 1 for quoted or reported speech and above 1 for direct address.

    Rows are scored independently, with no shuffle. A null or empty text gets the same score as a text without hits.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        features, hits = model.lexicon.examine(texts)
        return build_struct_array(score=_sigmoid(features @ model.weights), hits=hits)

    return flatten_struct(
        documents,
        map_texts(
            "text", score_batch, f"score double, hits array<{_HIT_TYPE}>", _CHUNK_BYTES
        ),
    )
