"""Column expressions shared by the jobs; all run inside the JVM."""
from textmod.functions.labels import (
    CLASS_NAMES,
    HARMFUL,
    TAXONOMY,
    decode_class,
    encode_class,
    flags_to_labels,
    labels_from_string,
    labels_to_flags,
    labels_to_string,
    response_json,
)
from textmod.functions.text import (
    letter_tokens,
    nfc,
    normalise_text,
    word_count,
    word_count_bin,
    WORD_COUNT_BINS,
)

__all__ = [
    "CLASS_NAMES", "HARMFUL", "TAXONOMY", "WORD_COUNT_BINS",
    "decode_class", "encode_class", "flags_to_labels", "labels_from_string", "labels_to_flags",
    "labels_to_string", "letter_tokens", "nfc", "normalise_text", "response_json",
    "word_count", "word_count_bin",
]
