"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds a task's memory.
SLICE_BYTES = 2**19
SPACE_BYTE = 0x20
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Up to eight bytes from each position, as one integer."""
        overlapping = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return overlapping[positions] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.read(self.starts, lengths)) + lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        owner, place = expand_group_indices((lengths[long] - 1) // 8)
        word, offset = long[owner], 8 * place + 8
        pieces = self.read(self.starts[word] + offset, lengths[word] - offset)
        np.add.at(hashes, word, splitmix64(splitmix64(pieces) + offset.view(np.uint64)))
        return hashes


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """What stands between ASCII white space, with A-Z in lower case. Null has no words."""
    data, offsets = _pack_texts(pc.ascii_lower(texts))
    return _split_by_mask(
        data, offsets, (data != SPACE_BYTE) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Runs of letters and digits in lower case, without punctuation. Null has no words."""
    data, offsets = _pack_texts(pc.utf8_lower(texts))
    inside = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # The UTF-8 forms of U+0080 to U+00BF and U+2000 to U+203F: typographic spaces and marks.
    short = np.flatnonzero(data == 0xC2)
    long = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    inside[np.concatenate([short, short + 1, long, long + 1, long + 2])] = False
    return _split_by_mask(np.where(inside, data, np.uint8(SPACE_BYTE)), offsets, inside)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    run = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(texts)]))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each element's group and its place in the group."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly and one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each after a space, and where they begin."""
    spaced = pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
    _, offsets, content = spaced.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.full(offsets[-1] + 16, SPACE_BYTE, np.uint8)
    data[: offsets[-1]] = np.frombuffer(content, np.uint8, offsets[-1])
    return data, offsets


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _split_by_mask(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> TokenizedTexts:
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))
