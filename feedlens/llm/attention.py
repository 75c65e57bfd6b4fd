"""A small causal self-attention language model over subword ids, in numpy."""

from __future__ import annotations

import numpy as np

#: Subwords with weights of their own; all others share the last row.
ROWS = 1024
#: Length of a context window, width of queries and keys, number of token mixtures.
CONTEXT, WIDTH, MIXTURES = 32, 16, 32
RATE = 0.02
_SHAPES = {"query": (ROWS, WIDTH), "key": (ROWS, WIDTH), "value": (ROWS, WIDTH), "near": (CONTEXT,),
           "out": (WIDTH, MIXTURES), "gate": (ROWS, MIXTURES), "token": (MIXTURES, ROWS)}
#: Columns of the slopes that every place of a window has, by the table they belong to.
_COLUMNS = {"gate": MIXTURES, "query": WIDTH, "key": WIDTH, "value": WIDTH, "token": MIXTURES}
_STOPS = np.cumsum(list(_COLUMNS.values()))[:-1]
#: Windows worked on at once, so few that what is computed for them stays in a core's cache.
BLOCK = 32
_BEFORE = np.arange(CONTEXT)[:, None] - np.arange(CONTEXT)[None, :]


def new_weights(seed: int = 1) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    return {name: (draw.standard_normal(shape) * (0.5 if name == "token" else 0.2)).astype(np.float32)
            for name, shape in _SHAPES.items()}


def pack(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in _SHAPES])


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape)
        at += size
    return out


def _softmax(x: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
    """Shares of the allowed places; values beyond 80 count as 80, so that sums stay finite."""
    if x.size and (x.max() > 80 or x.min() < -80):
        x = np.clip(x, np.float32(-80), np.float32(80))
    x = np.exp(x)
    if allowed is not None:
        x *= allowed
    # einsum starts no threads, which cost more than they save on arrays of this size
    x /= np.einsum("...k->...", x)[..., None]
    return x


def _attend(w: dict[str, np.ndarray], seen: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
    """Attention of the places from ``first`` on over all places up to their own."""
    query, key, value = (w[name].take(rows, axis=0) for name, rows in (
        ("query", seen[:, first:]), ("key", seen), ("value", seen)))
    back = _BEFORE[first:]
    near = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
    near *= np.float32(WIDTH ** -0.5)
    near += w["near"][back]
    share = _softmax(near, (back >= 0).astype(np.float32))
    return query, key, value, share, share @ value


def _gates(w: dict[str, np.ndarray], seen: np.ndarray, found: np.ndarray) -> np.ndarray:
    """How much each mixture counts at each place."""
    gate = w["gate"].take(seen, axis=0)
    gate += found @ w["out"]
    return _softmax(gate)


def token_chances(w: dict[str, np.ndarray], windows: np.ndarray, first: int) -> np.ndarray:
    """Chances of the tokens after the places from ``first`` on.

    ``windows`` holds ``CONTEXT`` + 1 rows of the tables each; what follows a place never
    has a part in its chance. ``w`` has ``shares``, each mixture's chances of the tokens.
    """
    seen, follow = windows[:, :-1], windows[:, first + 1:]
    mixed = _gates(w, seen[:, first:], _attend(w, seen, first)[-1])
    return np.einsum("btk,btk->bt", mixed, w["shares"].take(follow, axis=0))


def with_shares(w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The weights with the table that scoring reads instead of the token logits."""
    return w | {"shares": np.ascontiguousarray(_softmax(w["token"]).T)}


def _row_sums(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the values of each row of the tables; ``values`` has one more line, of zeros.

    Lines of a row are added by eights, which reads memory in order, then the sums of the eights.
    """
    order = np.argsort(rows.astype(np.int16), kind="stable")  # short integers sort in linear time
    count = np.bincount(rows, minlength=ROWS)
    eights = (count + 7) >> 3
    first = np.cumsum(eights) - eights
    line = np.full(int(eights.sum()) * 8, len(rows))
    line[np.arange(len(rows)) + np.repeat(first * 8 - (np.cumsum(count) - count), count)] = order
    line = line.reshape(-1, 8)
    sums = values.take(line[:, 0], axis=0)
    for i in range(1, 8):
        sums += values.take(line[:, i], axis=0)
    total = np.zeros((ROWS, values.shape[1]), dtype=np.float32)
    one = np.flatnonzero(eights == 1)
    total[one] = sums.take(first[one], axis=0)
    for row in np.flatnonzero(eights > 1).tolist():
        np.add.reduce(sums[first[row]:first[row] + eights[row]], axis=0, out=total[row])
    return total


def gradients(w: dict[str, np.ndarray], windows: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log chance of the next tokens, and its gradients."""
    many, scale = windows[:, 1:].size, np.float32(WIDTH ** -0.5)
    shares = _softmax(w["token"])
    by_token = np.ascontiguousarray(shares.T)
    # For every place of the windows: the slopes of its own rows, and the mixtures' parts in its chance.
    lines = np.zeros((windows.size + 1, sum(_COLUMNS.values())), dtype=np.float32)
    slopes = lines[:-1].reshape(*windows.shape, -1)
    gate, query_slope, key_slope, value_slope, counted = np.split(slopes, _STOPS, axis=2)
    out, near, loss = np.zeros_like(w["out"]), np.zeros((CONTEXT, CONTEXT), dtype=np.float32), 0.0
    for at in range(0, len(windows), BLOCK):
        own = slice(at, at + BLOCK)
        seen, follow = windows[own, :-1], windows[own, 1:]
        query, key, value, share, found = _attend(w, seen, 0)
        mixed = _gates(w, seen, found)
        parts = by_token.take(follow, axis=0)
        parts *= mixed
        chance = np.einsum("btk->bt", parts)
        loss -= float(np.log(chance).sum())
        parts /= chance[..., None]
        counted[own, 1:] = parts
        mixed -= parts
        mixed /= np.float32(many)
        gate[own, :-1] = mixed
        # products window by window are too small for BLAS to share out to threads, which costs more than it saves
        out += (found.transpose(0, 2, 1) @ mixed).sum(axis=0)
        back = mixed @ w["out"].T
        d = back @ np.ascontiguousarray(value.transpose(0, 2, 1))
        d -= np.einsum("btk,btk->bt", back, found)[..., None]
        d *= share
        near += d.sum(axis=0)
        d *= scale
        np.matmul(d, key, out=query_slope[own, :-1])
        np.matmul(d.transpose(0, 2, 1), query, out=key_slope[own, :-1])
        np.matmul(share.transpose(0, 2, 1), back, out=value_slope[own, :-1])
    total = _row_sums(windows.ravel(), lines)
    grad = dict(zip(_COLUMNS, np.split(total, _STOPS, axis=1)))
    counts = grad["token"] / np.float32(many)
    grad["token"] = shares * counts.sum(axis=0)[:, None] - counts.T
    low = _BEFORE >= 0
    grad["near"] = np.bincount(_BEFORE[low], near[low], CONTEXT).astype(np.float32)
    return loss / many, grad | {"out": out}


def train(flat: np.ndarray, windows: np.ndarray, batch: int, rate: float = RATE) -> tuple[np.ndarray, float]:
    """One pass of Adam over the windows, from packed weights to packed weights."""
    flat = flat.copy()
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    loss, steps = 0.0, 0
    for at in range(0, len(windows), batch):
        now, grad = gradients(unpack(flat), windows[at:at + batch])
        g = pack(grad)
        steps += 1
        loss += now
        mean *= np.float32(0.9)
        mean += np.float32(0.1) * g
        g *= g
        g *= np.float32(0.01)
        square *= np.float32(0.99)
        square += g
        size = rate * np.sqrt(1 - 0.99 ** steps) / (1 - 0.9 ** steps) * (1 - 0.9 * at / len(windows))
        np.sqrt(square, out=g)
        g += np.float32(1e-7)
        np.divide(mean, g, out=g)
        g *= np.float32(size)
        flat -= g
    return flat, loss / max(steps, 1)
