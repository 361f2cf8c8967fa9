"""A small recurrent network that reads a page's blocks in both directions and labels each of them.

For every block it sees the path of tags and names that leads there, its words, both hashed, and its
length, share of link text and ending. The state it carries tells it what stands around the block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain
from zlib import crc32

import numpy as np

from mobilake.llm.html_layouts import MARK, Layouts
from mobilake.llm.html_leaves import PATH_SIZE, WORD_SIZE, Block, Path, Reader

PATH_OUT, WORD_OUT, PLAIN, HIDDEN = 24, 12, 4, 24
INPUT = PATH_OUT + WORD_OUT + PLAIN
PAGES, EPOCHS, BATCH, RATE = 1_500, 6, 32, 0.01
KEPT_WORDS = 500_000
#: Cells of a padded batch: pages times the blocks of the longest.
CELLS = 32_768


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = at = crc32(word.lower().encode("utf-8", "replace")) % WORD_SIZE
        return at


_HASHES = _WordHashes()


def _plain(block: Block, words: int) -> tuple[float, float, float, float]:
    return np.log1p(words) / 5, block.linked / len(block.text), float(block.text[-1] in ".!?…:"), 1.0


def _path_row(path: Path) -> np.ndarray:
    row = np.zeros(PATH_SIZE, np.float32)
    row[list(path.nearest())] = 1
    return row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _padded(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (step, page): whether a block is there, and the step at which reading backwards meets it."""
    steps = np.arange(lengths.max())[:, None]
    return steps < lengths[None, :], np.where(steps < lengths[None, :], lengths[None, :] - 1 - steps, steps)


class Labeller:
    """The weights, a forward pass over padded pages, and its gradient."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"path": draw(PATH_SIZE, PATH_OUT) * 4, "word": draw(WORD_SIZE, WORD_OUT) * 4, "out": draw(2 * HIDDEN + INPUT, 1), "bias": np.zeros(1, np.float32)}
        for side in ("on", "back"):
            self.w |= {f"{side}_in": draw(INPUT, 4 * HIDDEN), f"{side}_state": draw(HIDDEN, 4 * HIDDEN), f"{side}_bias": np.zeros(4 * HIDDEN, np.float32)}

    def _read(self, x: np.ndarray, side: str, learning: bool) -> tuple[np.ndarray, list]:
        """Run over the steps of ``x`` (step, page, input); the states and, if ``learning``, what the gradient needs."""
        steps, pages, _ = x.shape
        given = x @ self.w[f"{side}_in"] + self.w[f"{side}_bias"]
        h, c, states, kept = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32), np.empty((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            z = given[t] + h @ self.w[f"{side}_state"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            enter, keep, show = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before = (h, c)
            c = keep * c + enter * new
            bent = np.tanh(c)
            states[t] = h = show * bent
            if learning:
                kept.append((*before, enter, keep, show, new, bent))
        return states, kept

    def _unread(self, x: np.ndarray, side: str, kept: list, d_states: np.ndarray, grads: dict) -> np.ndarray:
        """Add a reading's gradients to ``grads`` and return that of its input."""
        d_given, state = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), self.w[f"{side}_state"]
        dh, dc, d_state = np.zeros_like(d_states[0]), np.zeros_like(d_states[0]), np.zeros_like(state)
        for t in range(len(x) - 1, -1, -1):
            h, c, enter, keep, show, new, bent = kept[t]
            dh = dh + d_states[t]
            dc = dc + dh * show * (1 - bent * bent)
            d_given[t] = np.concatenate([dc * new * enter * (1 - enter), dc * c * keep * (1 - keep), dh * bent * show * (1 - show), dc * enter * (1 - new * new)], 1)
            d_state += h.T @ d_given[t]
            dh, dc = d_given[t] @ state.T, dc * keep
        grads[f"{side}_in"] = np.tensordot(x, d_given, ((0, 1), (0, 1)))
        grads[f"{side}_state"], grads[f"{side}_bias"] = d_state, d_given.sum((0, 1))
        return d_given @ self.w[f"{side}_in"].T

    def forward(self, x: np.ndarray, turned: np.ndarray, learning: bool = False) -> tuple[np.ndarray, tuple]:
        """The log odds that each block is the article's."""
        page = np.arange(x.shape[1])[None, :]
        backwards = x[turned, page]
        on, kept_on = self._read(x, "on", learning)
        back, kept_back = self._read(backwards, "back", learning)
        seen = np.concatenate([on, back[turned, page], x], 2)
        return (seen @ self.w["out"])[:, :, 0] + self.w["bias"], (backwards, kept_on, kept_back, seen)

    def gradients(self, paths: np.ndarray, words: np.ndarray, plain: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> dict:
        """Gradients of the log loss over a padded batch; the first three are (step, page, feature)."""
        there, turned = _padded(lengths)
        page = np.arange(paths.shape[1])[None, :]
        x = np.concatenate([paths @ self.w["path"], words @ self.w["word"], plain], 2)
        odds, (backwards, kept_on, kept_back, seen) = self.forward(x, turned, learning=True)
        d_odds = ((_sigmoid(odds) - wanted) * there / there.sum()).astype(np.float32)[:, :, None]
        grads = {"out": np.tensordot(seen, d_odds, ((0, 1), (0, 1))), "bias": d_odds.sum((0, 1))}
        d_seen = d_odds @ self.w["out"].T
        dx = d_seen[:, :, 2 * HIDDEN :] + self._unread(x, "on", kept_on, d_seen[:, :, :HIDDEN], grads)
        dx += self._unread(backwards, "back", kept_back, d_seen[:, :, HIDDEN : 2 * HIDDEN][turned, page], grads)[turned, page]
        grads["path"] = np.tensordot(paths, dx[:, :, :PATH_OUT], ((0, 1), (0, 1)))
        grads["word"] = np.tensordot(words, dx[:, :, PATH_OUT : PATH_OUT + WORD_OUT], ((0, 1), (0, 1)))
        return grads

    def scorer(self) -> Callable[[Sequence[list[Block]]], list[np.ndarray]]:
        """A function that gives every block's log odds, for pages that share a reader's paths."""
        known = np.zeros((0, PATH_OUT), np.float32)

        def vectors(blocks: list[Block]) -> np.ndarray:
            hashes = [list(map(_HASHES.__getitem__, b.text.split())) for b in blocks]
            sizes = np.array(list(map(len, hashes)))
            flat = np.fromiter(chain.from_iterable(hashes), np.int64, sizes.sum())
            words = np.add.reduceat(self.w["word"][flat], np.cumsum(sizes) - sizes)
            plain = np.array([_plain(b, n) for b, n in zip(blocks, sizes.tolist(), strict=True)], np.float32)
            return np.concatenate([known[[b.path.number for b in blocks]], words / sizes[:, None], plain], 1, dtype=np.float32)

        def score(pages: Sequence[list[Block]]) -> list[np.ndarray]:
            nonlocal known
            paths = {b.path.number: b.path for blocks in pages for b in blocks}
            if not paths:
                return [np.zeros(0, np.float32) for _ in pages]
            known = np.zeros((max(paths) + 1, PATH_OUT), np.float32)
            known[list(paths)] = np.stack([_path_row(p) for p in paths.values()]) @ self.w["path"]
            out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
            order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
            while order:
                longest = len(pages[order[-1]])
                group = order[-max(1, CELLS // longest) :]
                del order[-len(group) :]
                lengths = np.array([len(pages[i]) for i in group])
                there, turned = _padded(lengths)
                x = np.zeros((longest, len(group), INPUT), np.float32)
                for k, i in enumerate(group):
                    x[: len(pages[i]), k] = vectors(pages[i])
                odds, _ = self.forward(x, turned)
                for k, i in enumerate(group):
                    out[i] = odds[: lengths[k], k]
            return out

        return score


def examples(seed: int, pages: int) -> list[tuple[list[Block], np.ndarray]]:
    """Invented pages as blocks with their labels."""
    layouts, reader, out = Layouts(seed), Reader(), []
    for _ in range(pages):
        blocks = reader.blocks(layouts.page())
        labels = np.array([MARK in b.text for b in blocks], np.float32)
        for b in blocks:
            b.text = b.text.replace(MARK, "")
        if blocks:
            out.append((blocks, labels))
    return out


def _dense(pages: list[tuple[list[Block], np.ndarray]]) -> tuple[np.ndarray, ...]:
    """A padded batch: path, word and plain features, labels and lengths."""
    lengths = np.array([len(blocks) for blocks, _ in pages])
    shape = lengths.max(), len(pages)
    paths, words, plain, wanted = (np.zeros((*shape, n), np.float32) for n in (PATH_SIZE, WORD_SIZE, PLAIN, 1))
    for k, (blocks, labels) in enumerate(pages):
        wanted[: len(blocks), k, 0] = labels
        for t, b in enumerate(blocks):
            held = b.text.split()
            paths[t, k] = _path_row(b.path)
            np.add.at(words[t, k], [_HASHES[w] for w in held], 1 / len(held))
            plain[t, k] = _plain(b, len(held))
    return paths, words, plain, wanted[:, :, 0], lengths


@cache
def trained(seed: int = 7) -> Labeller:
    """A labeller fitted to invented pages; always the same for one seed."""
    labeller, pages = Labeller(seed), examples(seed, PAGES)
    pages.sort(key=lambda p: len(p[0]))
    batches = [_dense(pages[at : at + BATCH]) for at in range(0, len(pages), BATCH)]
    r = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in labeller.w.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        for at in r.permutation(len(batches)):
            step += 1
            rate = RATE * (1 - (step - 1) / (EPOCHS * len(batches)))
            for name, g in labeller.gradients(*batches[at]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                labeller.w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return labeller
