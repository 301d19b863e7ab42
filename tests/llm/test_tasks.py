"""Functions that are sent to tasks."""

import pickle
import subprocess
import sys

from pyspark import cloudpickle

from parcelstar.llm import byte_pairs, queries

#: Runs the pickled function again and again, as tasks in one process do, where the package can't be imported.
TASKS = """
import pickle, resource, sys
sys.modules["parcelstar"] = None
sent, texts, peaks = open(sys.argv[1], "rb").read(), ["some words, it's 12 of them "] * 50, []
for _ in range(10):
    assert pickle.loads(sent)(texts) == pickle.loads(sent)(texts)
    peaks.append(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10)
assert peaks[-1] - peaks[2] < 60, peaks
"""


def test_counting_tokens_needs_no_package_and_keeps_no_memory(tmp_path):
    codec = queries.vocabulary()

    def task(texts):
        return byte_pairs.Counter(codec)(texts).tolist()

    (tmp_path / "task").write_bytes(cloudpickle.dumps(task))
    assert pickle.loads(cloudpickle.dumps(task))(["a b"]) == [2]
    subprocess.run([sys.executable, "-c", TASKS, str(tmp_path / "task")], check=True, cwd=tmp_path)
