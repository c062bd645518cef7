"""Plain text input: every line once, however often and in whatever pieces a folder is loaded."""

from __future__ import annotations

import tempfile

from postlens.streaming.text_files import load_text_messages, malformed_lines
from tests.feeds import post


def test_loading_again_adds_new_files_only(spark):
    folder, base, other = (tempfile.mkdtemp(prefix="postlens-text-") for _ in range(3))
    # Made-up lines; some are deliberately broken, and one message and one broken line are repeated.
    files = [
        [post(1, "one line", "en", 7, 1000), "", "{broken", post(1, "one line", "en", 7, 1000)],
        ["null", '{"delete":{}} trailing', post("2", None, None, None)],
        ["{broken", " \t", post(3, "ü", "fr", 8)],
    ]

    def write(n: int) -> None:
        with open(f"{folder}/{n}.txt", "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"{line}\n" for line in files[n]))

    def tables(at: str) -> tuple:
        posts = load_text_messages(spark, folder, at)
        return sorted(map(repr, posts.collect())), sorted(r.value for r in malformed_lines(spark, at).collect())

    assert tables(base) == ([], [])  # an empty folder
    write(0)
    first = tables(base)
    assert tables(base) == first and len(first[0]) == 2 and first[1] == ["", "{broken"]
    write(1)
    write(2)
    grown = tables(base)
    assert grown == tables(other) and len(grown[0]) + len(grown[1]) == sum(map(len, files))
    assert grown[1] == sorted(["", "{broken", "null", "{broken", " \t"])
    assert "Row(id='1', user_id='7', lang='en', text='one\\u2028line', ts=1000)" in grown[0]
