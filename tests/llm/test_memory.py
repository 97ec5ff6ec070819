"""What a worker still holds after its task, and what the encoder keeps."""

import os
import subprocess
import sys

import pytest

from visitlens.llm.bpe import ByteBpe

TASK = """
import os, random
import pyarrow as pa
from visitlens.llm.repeated_passages import _stretches

def held():
    with open("/proc/self/statm") as file:
        size, shared = map(int, file.read().split()[1:3])
    return (size - shared) * os.sysconf("SC_PAGE_SIZE") >> 20

def batches():  # made-up texts
    yield pa.record_batch({"doc_id": list(range(10_000)), "text": [random.randbytes(1000).hex() for _ in range(10_000)]})

before = held()
for _ in _stretches(100)(batches()):
    pass
print(held() - before)
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads the process's memory from /proc")
def test_task_gives_its_memory_back():
    run = subprocess.run([sys.executable, "-c", TASK], capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(run.stdout.split()[-1]) < 40


def test_encoder_keeps_few_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = ByteBpe(file.read())
    letters = "abcdefghij"
    word = lambda n: "".join(letters[int(digit)] for digit in f"{n:06}")
    for start in range(0, 150_000, 10_000):
        encoder.encode([" ".join(map(word, range(start, start + 10_000)))])
    assert len(encoder.words) < 70_000
