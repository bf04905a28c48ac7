"""A linear-chain conditional random field over the lines of a text.

Each line is content or boilerplate. A line's features give a score for
"content"; four transition weights score neighbouring labels. Training
maximises the likelihood of labelled line sequences; Viterbi decoding finds the
best labelling of a new text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIGNS = b"#*$%&|<>!"
LINE_FEATURES = 7
# Longer training sequences are cut into runs of so many lines, which bounds memory.
TRAINING_RUN = 64


def line_features(line: bytes, words: list[bytes]) -> tuple[float, ...]:
    """Bias, signs per word, capitals only, repeated words, sentence end, few words, average word length."""
    n = len(words)
    if not n:
        return (1.0,) + (0.0,) * (LINE_FEATURES - 1)
    signs = len(line) - len(line.translate(None, SIGNS))
    return (
        1.0,
        min(signs / n, 2.0),
        float(line.isupper()),
        1.0 - len(set(words)) / n,
        float(words[-1][-1:] in (b".", b"?", b"!", b":")),
        float(n < 5),
        min(len(line) / n / 10.0, 3.0),
    )


@dataclass(frozen=True)
class LineCrf:
    """Weights of the content score, and of moves from label to label (0 boilerplate, 1 content)."""

    weights: np.ndarray
    moves: np.ndarray

    def content_lines(self, features: list[tuple[float, ...]]) -> list[bool]:
        """Viterbi labels of one text's lines: True where a line is content."""
        scores = (np.array(features) @ self.weights).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        no, yes, back = 0.0, scores[0], []
        for score in scores[1:]:
            from_yes_to_no, from_yes_to_yes = yes + m10 > no + m00, yes + m11 >= no + m01
            back.append((from_yes_to_no, from_yes_to_yes))
            no, yes = (
                yes + m10 if from_yes_to_no else no + m00,
                score + (yes + m11 if from_yes_to_yes else no + m01),
            )
        label = yes >= no
        labels = [label]
        for moved in reversed(back):
            label = moved[label]
            labels.append(label)
        return labels[::-1]


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1) -> LineCrf:
    """Fit on sequences of lines, each an array of features (lines x features) and one of labels (0 or 1)."""
    runs = [(x[i : i + TRAINING_RUN], y[i : i + TRAINING_RUN]) for x, y in sequences for i in range(0, len(x), TRAINING_RUN)]
    length = max(len(y) for _, y in runs)
    x = np.zeros((len(runs), length, LINE_FEATURES))
    label = np.zeros((len(runs), length), int)
    inside = np.zeros((len(runs), length), bool)
    for row, (features, labels) in enumerate(runs):
        x[row, : len(labels)], label[row, : len(labels)], inside[row, : len(labels)] = features, labels, True
    weight = np.full(len(runs), 1 / len(runs))
    seen_x = np.einsum("r,rl,rlf->f", weight, label * inside, x)
    moved = 2 * label[:, :-1] + label[:, 1:]
    seen_moves = np.array([(weight[:, None] * ((moved == move) & inside[:, 1:])).sum() for move in range(4)])
    theta = np.zeros(LINE_FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        emit = np.stack([np.zeros(x.shape[:2]), x @ theta[:LINE_FEATURES]], 2)
        moves = theta[LINE_FEATURES:].reshape(2, 2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for i in range(1, length):
            reach = np.logaddexp(forward[:, i - 1, :1] + moves[0], forward[:, i - 1, 1:] + moves[1]) + emit[:, i]
            forward[:, i] = np.where(inside[:, i, None], reach, forward[:, i - 1])
        for i in range(length - 2, -1, -1):
            ahead = emit[:, i + 1] + backward[:, i + 1]
            reach = np.logaddexp(ahead[:, :1] + moves[:, 0], ahead[:, 1:] + moves[:, 1])
            backward[:, i] = np.where(inside[:, i + 1, None], reach, 0.0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        content = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * inside
        pair = (
            forward[:, :-1, :, None] + moves + (emit + backward)[:, 1:, None, :] - total[:, None, None, None]
        )
        pairs = np.einsum("r,rlab->ab", weight, np.exp(np.minimum(pair, 0.0)) * inside[:, 1:, None, None])
        gradient = np.concatenate(
            [seen_x - np.einsum("r,rl,rlf->f", weight, content, x), seen_moves - pairs.ravel()]
        ) - 0.001 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineCrf(theta[:LINE_FEATURES], theta[LINE_FEATURES:].reshape(2, 2))
