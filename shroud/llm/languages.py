"""Languages of words and documents by a linear-chain conditional random field.

Each word of a text gets a language. Its evidence are learned weights of the word itself (lexicon),
of its first and last bytes (affixes) and of the character trigrams in it; learned transitions
between neighbouring words carry the context, also where a text switches language. Word
probabilities come from the forward-backward algorithm over the whole text. Long texts go through it in
pieces with some context on either side, so that memory stays bounded; a word over ``CONTEXT`` bytes long
is judged by its first ones.

The model is trained here, on a bounded sample of labelled texts, by gradient ascent on the
conditional likelihood. Training sequences join runs of words from texts of different languages, so
that transitions are learned from switches too. Null texts and texts without a letter are ``und``
with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm import hashing
from shroud.session import ship_package

#: Labelled texts in the training sample, and the longest text it takes (characters).
SAMPLE_ROWS, SAMPLE_LENGTH = 2000, 20_000
UNKNOWN = "und"
#: Bytes of a text tagged at once, and bytes around them that only lend context.
PIECE, CONTEXT = 4096, 256
_BITS = 17
_SLOTS = 1 << _BITS
#: Longest run of training words in one sequence, and words of one language in a row.
_LENGTH, _RUN = 48, 12


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start, their four word-level feature slots, and the trigram slot at each byte."""
    starts, ends, lexicon = hashing.words(data, hashing.NOT_ALPHANUMERIC)
    values = hashing.byte_values(hashing.NOT_ALPHANUMERIC)[data]
    padded = np.concatenate((values, np.zeros(3, np.uint64)))
    trigrams = padded[:-3] * np.uint64(3) ^ padded[1:-2] * np.uint64(5) ^ padded[2:-1] * np.uint64(7)
    trigrams = hashing.mix(trigrams)[: len(data)]
    first, last = trigrams[starts], trigrams[np.maximum(ends - 3, starts)]
    last_two = hashing.mix(values[ends - 1] * np.uint64(11) ^ values[np.maximum(ends - 2, starts)])
    slot = lambda h, kind: (hashing.mix(h + np.uint64(kind)) >> np.uint64(64 - _BITS)).astype(np.int32)
    word_slots = np.stack([slot(lexicon, 1), slot(first, 2), slot(last, 3), slot(last_two, 4)], axis=1)
    return np.stack([starts, ends], axis=1), word_slots, slot(trigrams, 5)


@dataclass
class WordTagger:
    """Feature weights (slots x languages), and log transition and start weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word bounds and each word's weight per language."""
        bounds, word_slots, trigrams = features(data)
        total = np.zeros((len(data) + 1, len(self.languages)), np.float64)
        np.cumsum(self.weights[trigrams], axis=0, out=total[1:])
        inner = total[np.maximum(bounds[:, 1] - 2, bounds[:, 0] + 1)] - total[bounds[:, 0]]
        return bounds, self.weights[word_slots].sum(axis=1) + inner

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Each language's share of each text's words."""
        total, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if not self.languages:
            return total
        cuts = [(i, at) for i, text in enumerate(texts) for at in range(0, len(text), PIECE)]
        pieces = [texts[i][max(0, at - CONTEXT) : at + PIECE + CONTEXT] for i, at in cuts]
        for first, last, data, bounds in hashing.blocks(pieces, 1 << 19):
            words, evidence = self.evidence(np.frombuffer(data, np.uint8))
            piece = np.searchsorted(bounds, words[:, 0], side="right") - 1
            posterior = self.posteriors(evidence, np.bincount(piece, minlength=last - first))
            text, at = np.array(cuts[first:last])[piece].T
            place = words[:, 0] - bounds[piece] + np.maximum(at - CONTEXT, 0)
            own = (place >= at) & (place < at + PIECE)
            np.add.at(total, text[own], posterior[own])
            counts += np.bincount(text[own], minlength=len(texts))
        return total / np.maximum(counts, 1)[:, None]

    def posteriors(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities of each word's language; sequences of ``lengths`` lie one after another."""
        return forward_backward(evidence, lengths, self.transitions)[0]


def forward_backward(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posteriors per word, and expected transition counts over all sequences.

    All sequences advance together, longest first, so a step costs as much as sequences reach it.
    """
    n_labels = evidence.shape[1]
    order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    potentials = np.exp(evidence - evidence.max(axis=1, keepdims=True)) + 1e-30
    move = np.exp(transitions - transitions.max())
    forward = np.empty_like(potentials)
    posterior = np.empty_like(potentials)
    pairs = np.zeros((n_labels, n_labels))
    state = np.full((len(sizes), n_labels), 1.0 / n_labels)
    for t in range(steps):
        rows = offsets[: active[t]] + t
        state = (state[: active[t]] @ move if t else state[: active[t]]) * potentials[rows]
        state /= state.sum(axis=1, keepdims=True)
        forward[rows] = state
    back = np.ones((0, n_labels))
    for t in range(steps - 1, -1, -1):
        n = active[t]
        rows = offsets[:n] + t
        if len(back) < n:
            back = np.concatenate((back, np.ones((n - len(back), n_labels))))
        now = forward[rows] * back
        posterior[rows] = now / now.sum(axis=1, keepdims=True)
        if t:
            ahead = potentials[rows] * back
            before = forward[rows - 1]
            scale = np.einsum("ni,ij,nj->n", before, move, ahead)
            pairs += move * ((before / scale[:, None]).T @ ahead)
            back = ahead @ move.T
            back /= back.sum(axis=1, keepdims=True)
    return posterior, pairs


def _sequences(texts: list[bytes], labels: np.ndarray, rng: np.random.Generator) -> Iterator[tuple]:
    """Training texts as features, dealt into runs of words that are joined in random order."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    bounds, word_slots, trigrams = features(data)
    docs = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), bounds[:, 0], side="right")
    places = np.arange(len(docs))
    new = np.concatenate(([True], docs[1:] != docs[:-1]))
    first = np.maximum.accumulate(np.where(new, places, 0))
    run = docs.astype(np.int64) * (1 << 32) + (places - first) // _RUN
    keys, run = np.unique(run, return_inverse=True)
    order = np.argsort(rng.permutation(len(keys))[run], kind="stable")
    return bounds[order], word_slots[order], trigrams, labels[docs][order]


def train(texts: list[bytes], languages: list[str], passes: int = 3, batch: int = 64, rate: float = 0.3,
          seed: int = 0) -> WordTagger:
    """Fit the weights by mini-batches of sequences with per-weight step sizes."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages], np.int64)
    model = WordTagger(names, np.zeros((_SLOTS, max(1, len(names)))), np.zeros((len(names), len(names))))
    if len(names) < 2:
        return model
    rng = np.random.default_rng(seed)
    squares, moves = np.full(_SLOTS * len(names), 1e-2), np.full((len(names), len(names)), 1.0)
    for _ in range(passes):
        bounds, word_slots, trigrams, truth = _sequences(texts, labels, rng)
        spans = np.minimum(bounds[:, 1] - bounds[:, 0] - 2, 12)
        step = batch * _LENGTH
        for at in range(0, len(truth), step):
            slots, gold = word_slots[at : at + step], truth[at : at + step]
            n = len(gold)
            inner = np.maximum(spans[at : at + step], 1)
            word = np.repeat(np.arange(n), inner)
            place = np.arange(len(word)) - np.repeat(np.cumsum(inner) - inner, inner)
            grams = trigrams[bounds[at : at + step, 0][word] + place]
            evidence = model.weights[slots].sum(axis=1)
            np.add.at(evidence, word, model.weights[grams])
            lengths = np.full(-(-n // _LENGTH), _LENGTH)
            lengths[-1] = n - _LENGTH * (len(lengths) - 1)
            posterior, pairs = forward_backward(evidence, lengths, model.transitions)
            residual = -posterior
            residual[np.arange(n), gold] += 1
            touched = np.concatenate((slots.ravel(), grams))
            change = np.concatenate((np.repeat(residual, slots.shape[1], axis=0), residual[word]))
            flat = touched[:, None] * len(names) + np.arange(len(names))
            gradient = np.bincount(flat.ravel(), change.ravel(), _SLOTS * len(names))
            squares += gradient**2
            model.weights += (rate * gradient / np.sqrt(squares)).reshape(_SLOTS, -1) * 0.3
            inside = np.ones(n, bool)
            inside[::_LENGTH] = False
            seen = np.bincount(gold[np.flatnonzero(inside) - 1] * len(names) + gold[inside], minlength=len(names) ** 2)
            gradient = seen.reshape(pairs.shape) - pairs
            moves += gradient**2
            model.transitions += rate * gradient / np.sqrt(moves)
    return model


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
        rows: int = SAMPLE_ROWS, length: int = SAMPLE_LENGTH) -> WordTagger:
    """Train on at most ``rows`` labelled texts of up to ``length`` characters, drawn by key hash."""
    usable = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) <= length)).select(
        text_col, lang_col, F.xxhash64(F.col(key_col).cast("string"), text_col).alias("draw"))
    # Hashes below a bound pick few more rows than wanted, so that few texts come to the driver.
    share = min(1.0, (rows + 5 * rows**0.5) / max(usable.count(), 1))
    drawn = usable.filter(F.col("draw") <= min(int(share * 2**64) - 2**63, 2**63 - 1))
    sample = drawn.orderBy("draw", text_col, lang_col).limit(rows).collect()
    return train([r[0].encode() for r in sample], [r[1] for r in sample])


def identify(docs: DataFrame, model: WordTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its main language, that language's share of the words, and all shares.

    Ties go to the language first in the alphabet.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        tagger = shared.value
        for batch in batches:
            texts = hashing.utf8(batch.column(1))
            names, scores, shares = [], [], []
            total = tagger.shares(texts)
            for i, text in enumerate(texts):
                if not tagger.languages or not any(map(str.isalpha, text.decode())):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    shares.append([])
                    continue
                best = int(total[i].argmax())
                names.append(tagger.languages[best])
                scores.append(min(1.0, float(total[i, best])))
                shares.append(list(zip(tagger.languages, total[i].tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))], names=[id_col, "lang", "score", "shares"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, lang string, score double, shares map<string,double>")
