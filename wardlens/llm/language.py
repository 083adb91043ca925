"""Language identification by mixture inference, based on Lui, Lau and Baldwin (2014).

Each language is modelled as a distribution over hashed byte n-grams, which assigns a likelihood to every word. A
document is a mixture of languages: expectation-maximisation estimates their proportions, and languages are added
greedily, most likely first, for as long as the penalised likelihood improves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.support.batches import (
    Columns,
    make_batch_udf,
    flatten_to_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
)
from wardlens.llm.support.rows import PassthroughTable
from wardlens.sources.scratch import workspace

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING_WEIGHT = 0.01
_MAX_WORD_LENGTH = 24
_MAX_WORD_LOG_RATIO = 8.0
_EM_STEPS = 8
_SLICE_BYTES = 1 << 19
_MAX_BUFFERED_COUNTS = 1 << 21

_SPACE = ord(" ")
# Translation table that keeps lower-case ASCII letters and non-ASCII bytes, and maps everything else to a space.
_LETTER_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else _SPACE for byte in range(256)
)
_PREDICTION_SCHEMA = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram language model, indexed as ``log_probabilities[order, bucket, language]``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lower-case texts and their offsets. Padding keeps n-grams from spanning two texts."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " " * 3, ""
    )
    data, offsets = flatten_to_bytes(padded)
    return np.frombuffer(data.tobytes().translate(_LETTER_BYTES), np.uint8), offsets


def _ngram_buckets(text_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket of the n-gram at each byte, per order. N-grams starting with two spaces use bucket 0."""
    windows = np.ndarray(
        len(text_bytes), "<u4", text_bytes.tobytes() + b"   ", strides=(1,)
    ).copy()
    windows *= (windows & 0xFFFF) != (_SPACE << 8 | _SPACE)
    for order in _NGRAM_ORDERS:
        yield (windows & np.uint32(256**order - 1)) * np.uint32(
            0x9E3779B1
        ) >> np.uint32(32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush() -> Iterator[Columns]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            features = np.flatnonzero(counts)
            yield pa.repeat(lang, len(features)), features, counts.ravel()[features]

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = counts_by_lang.setdefault(
                lang, np.zeros((len(_NGRAM_ORDERS), _NUM_BUCKETS), np.int64)
            )
            for row_slice in iter_batch_slices(_SLICE_BYTES, texts):
                for order, buckets in enumerate(
                    _ngram_buckets(_normalize_texts(texts[row_slice])[0])
                ):
                    counts[order, 1:] += np.bincount(buckets, minlength=_NUM_BUCKETS)[
                        1:
                    ]
            if len(counts_by_lang) * counts.size > _MAX_BUFFERED_COUNTS:
                yield from flush()
    yield from flush()


def train_language_model(
    labelled_docs: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train an n-gram model on each row's full ``text`` and ``lang`` label. Rows where either is null are ignored.

    The model uses 1 MiB per language regardless of corpus size. Raises ValueError above ``max_languages`` labels.
    """
    df = PassthroughTable(labelled_docs, "text", "lang").rows.dropna(
        subset=["text", "lang"]
    )
    df = df.select(
        *(
            F.make_valid_utf8(F.col(name).cast("string")).alias(name)
            for name in ("text", "lang")
        )
    )
    partial_counts = map_batches(
        df, _count_ngrams, "lang string, feature int, seen long"
    )
    total_counts = partial_counts.groupBy("lang", "feature").agg(
        F.sum("seen").alias("seen")
    )
    with workspace(labelled_docs.sparkSession, "ngram-counts") as scratch:
        total_counts = scratch.table(total_counts)
        languages = sorted(
            row.lang
            for row in total_counts.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        table = total_counts.toArrow()

    counts = np.zeros((len(_NGRAM_ORDERS) * _NUM_BUCKETS, len(languages)), np.float32)
    lang_idx = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    counts[table["feature"].to_numpy(), lang_idx.to_numpy()] = table["seen"].to_numpy()
    counts = counts.reshape(len(_NGRAM_ORDERS), _NUM_BUCKETS, len(languages))
    lang_probs = counts / np.maximum(
        counts.sum(axis=1, keepdims=True, dtype=np.float64), 1
    ).astype(np.float32)
    # Smooth towards the pooled distribution so unseen n-grams do not favour the language with the least training data.
    pooled_probs = (lang_probs.sum(axis=2, keepdims=True) + 1 / _NUM_BUCKETS) / (
        len(languages) + 1
    )
    return LanguageModel(
        tuple(languages),
        np.log((1 - _SMOOTHING_WEIGHT) * lang_probs + _SMOOTHING_WEIGHT * pooled_probs),
    )


def _get_slice_bytes(model: LanguageModel) -> int:
    """Return the number of bytes to score at once. Texts longer than this are scored in chunks."""
    return 4 * _SLICE_BYTES // max(len(model.languages), 4)


def _score_words(
    model: LanguageModel, text_bytes: np.ndarray, starts: np.ndarray, end: int
) -> np.ndarray:
    """Return ``[language, word]`` log-likelihoods of consecutive words, averaged over the n-gram orders."""
    orders = zip(
        model.log_probabilities,
        _ngram_buckets(text_bytes[starts[0] : end + max(_NGRAM_ORDERS)]),
    )
    byte_scores = sum(
        log_probs.take(buckets[: end - starts[0]], axis=0)
        for log_probs, buckets in orders
    )
    return np.stack(
        [np.add.reduceat(column, starts - starts[0]) for column in byte_scores.T]
    ) / len(_NGRAM_ORDERS)


def _word_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``[language, word]`` likelihoods relative to each word's maximum, and the word count of each text.

    Every text has at least one word. Long runs of letters are split to support scripts written without spaces.
    """
    text_bytes, offsets = _normalize_texts(texts)
    is_start = np.append(
        (text_bytes[:-1] == _SPACE) & (text_bytes[1:] != _SPACE), False
    )
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    num_splits = (np.diff(starts, append=len(text_bytes)) - 1) // _MAX_WORD_LENGTH
    is_start[
        np.repeat(starts, num_splits)
        + concat_ranges(np.ones_like(num_splits), num_splits) * _MAX_WORD_LENGTH
    ] = True
    starts = np.flatnonzero(is_start)

    chunks = np.split(
        starts, np.flatnonzero(run_start_mask(starts // _get_slice_bytes(model)))[1:]
    )
    ends = [*(chunk[0] for chunk in chunks[1:]), len(text_bytes)]
    word_scores = np.hstack(
        [
            _score_words(model, text_bytes, chunk, end)
            for chunk, end in zip(chunks, ends)
        ]
    )
    log_ratios = np.maximum(word_scores - word_scores.max(axis=0), -_MAX_WORD_LOG_RATIO)
    return np.exp(log_ratios), np.diff(np.searchsorted(starts, offsets))


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation over each text's allowed languages and return proportions and log-likelihoods."""
    starts = lengths_to_offsets(word_counts)[:-1]
    shares = lang_mask / lang_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = np.repeat(shares.astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint /= marginal
        shares = np.add.reduceat(joint, starts, axis=1) / word_counts
    return shares / shares.sum(axis=0), np.add.reduceat(
        np.log(marginal), starts, dtype=np.float64
    )


def _select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each text's languages and return the ``[language, text]`` proportions and per-text scores."""
    num_languages = len(likelihoods)
    active_idx = np.arange(len(word_counts))
    starts = lengths_to_offsets(word_counts)[:-1]
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), starts, axis=1, dtype=np.float64
    )
    best_loglik = monolingual_loglik.max(axis=0)
    confidence = 1 / np.exp(monolingual_loglik - best_loglik).sum(axis=0)
    selected_mask = np.arange(num_languages)[:, None] == monolingual_loglik.argmax(
        axis=0
    )
    shares = selected_mask.astype(np.float64)
    unconstrained_shares, _ = _run_em(
        likelihoods, word_counts, np.ones_like(selected_mask)
    )

    for _ in range(num_languages - 1):
        trial_mask = selected_mask[:, active_idx]
        trial_mask[
            np.where(trial_mask, -1, unconstrained_shares[:, active_idx]).argmax(
                axis=0
            ),
            np.arange(len(active_idx)),
        ] = True
        active_likelihoods = likelihoods.take(
            concat_ranges(starts[active_idx], word_counts[active_idx]), axis=1
        )
        trial_shares, trial_loglik = _run_em(
            active_likelihoods, word_counts[active_idx], trial_mask
        )
        improved = trial_loglik - best_loglik[active_idx] > penalty * np.log1p(
            word_counts[active_idx]
        )
        active_idx = active_idx[improved]
        if not len(active_idx):
            break
        selected_mask[:, active_idx], shares[:, active_idx], best_loglik[active_idx] = (
            trial_mask[:, improved],
            trial_shares[:, improved],
            trial_loglik[improved],
        )
        confidence[active_idx] = 1
    return shares, shares.max(axis=0) * confidence


def _predict(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.Array:
    row_slices = iter_batch_slices(_get_slice_bytes(model), texts, row_bytes=4)
    results = [
        _select_mixtures(*_word_likelihoods(model, texts[row_slice]), penalty)
        for row_slice in row_slices
    ]
    shares, scores = (np.concatenate(arrays, axis=-1) for arrays in zip(*results))
    labels = pa.array(model.languages)
    ranked_idx = np.argsort(-shares.T, axis=1, kind="stable")
    ranked_shares = np.take_along_axis(shares.T, ranked_idx, axis=1)
    is_present = ranked_shares > 0
    components = pa.StructArray.from_arrays(
        [labels.take(ranked_idx[is_present]), ranked_shares[is_present]],
        ["lang", "share"],
    )
    mixtures = pa.ListArray.from_arrays(
        lengths_to_offsets(is_present.sum(axis=1)), components
    )
    return pa.StructArray.from_arrays(
        [labels.take(ranked_idx[:, 0]), scores, mixtures], ["lang", "score", "mixture"]
    )


def _with_prediction(df: DataFrame, model: LanguageModel, penalty: float) -> DataFrame:
    """Add a ``prediction`` column, which is null where the language is undetermined."""
    if not model.languages:
        return df.withColumn("prediction", F.lit(None).cast(_PREDICTION_SCHEMA))
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_batch_udf(
        df.sparkSession,
        lambda texts: _predict(broadcast_model.value, texts, penalty),
        _PREDICTION_SCHEMA,
    )
    return df.withColumn(
        "prediction",
        F.when(F.col("text").rlike(r"\p{L}"), predict_udf(F.make_valid_utf8("text"))),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` columns, using only each row's full ``text`` and no shuffle.

    ``mixture`` lists the selected languages with their shares of the words in descending order, and ``lang_pred`` is
    the first of them; ties are broken by language name. An additional language must improve the log-likelihood by
    more than ``penalty * log(words + 1)``. ``score`` is the largest share or, if only one language is selected, that
    language's posterior probability.

    Texts that are null or have no letters, and all texts if the model has no languages, get ``und`` with score 0 and
    an empty mixture. Duplicate rows get identical results, and existing columns with the output names are overwritten.
    """
    table = PassthroughTable(docs, "text")
    return table.restore(
        _with_prediction(table.rows, model, penalty),
        lang_pred=F.coalesce("prediction.lang", F.lit(UNDETERMINED)),
        score=F.coalesce("prediction.score", F.lit(0.0)),
        mixture=F.coalesce("prediction.mixture", F.array()),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, penalty: float = 2.0
) -> DataFrame:
    """Keep the rows, unchanged, for which :func:`identify_languages` detects a language scoring at least ``min_score``.

    The default drops texts with no letters and texts in which no language accounts for at least half of the words.
    """
    table = PassthroughTable(docs, "text")
    return table.restore(
        _with_prediction(table.rows, model, penalty).filter(
            F.col("prediction.score") >= min_score
        )
    )
