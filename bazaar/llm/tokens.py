"""Token ids of whole texts, with the ids of each word kept for its next use."""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

# Words kept per task, each about 200 bytes; as many older ones are kept beside them.
KEPT_WORDS = 600_000
# Words that a Python worker keeps for its next task; those met first are the frequent ones.
KEPT_BETWEEN_TASKS = 300_000
CLOSING_MARKS = ".,;:!?|"
# Below this code point a letter is one character in every normal form.
COMBINING = 0x300


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its packed token ids, encoding it when it is first met.

    Holds for tokenizers that lower-case, drop white space and split letters from
    marks, so that a word's ids don't depend on its neighbours. A word of plain letters
    goes to the tokenizer's model at once; anything else takes the whole way.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        super().__init__()
        self.tokenizer, self.code = tokenizer, {"<u2": "H", "<u4": "I"}[dtype]
        self.split = tokenizer.model.tokenize
        self.marks = {mark: self.whole(mark) for mark in CLOSING_MARKS}
        # How the model's vocabulary writes the letters beyond ASCII.
        self.letters = {code: "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(chr(code)))
                        for code in range(128, COMBINING) if chr(code).isalpha()}
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            base = text.lower()
            mark = self.marks.get(base[-1], b"")
            if mark:
                base = base[:-1]
            if not base.isalpha():
                ids = self.whole(text)
            elif base.isascii():
                ids = array(self.code, [token.id for token in self.split(base)]).tobytes() + mark
            elif ord(max(base)) < COMBINING:
                base = base.translate(self.letters)
                ids = array(self.code, [token.id for token in self.split(base)]).tobytes() + mark
            else:
                ids = self.whole(text)
        self[word] = ids
        return ids

    def of_words(self, text: str) -> bytes:
        """The packed ids of a text, word by word."""
        return b"".join(map(self.__getitem__, text.encode().split()))

    def end_task(self) -> None:
        """Free the memory of all but the first words, for whatever this process does next."""
        self.older = dict(islice(self.items(), KEPT_BETWEEN_TASKS))
        self.clear()

    def whole(self, text: str) -> bytes:
        """The packed ids of any text, by the tokenizer's whole way."""
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


_encoders: dict[str, WordIds] = {}


@lru_cache(maxsize=1)
def id_type(tokenizer_json: str) -> str:
    """Two bytes for an id if all of the vocabulary fits, else four; little-endian."""
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    return "<u2" if size <= 1 << 16 else "<u4"


def encoder(tokenizer_json: str, dtype: str) -> WordIds:
    """The word ids of a tokenizer, made once per Python process."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordIds(Tokenizer.from_str(tokenizer_json), dtype)
    return _encoders[tokenizer_json]
