"""Python tasks must run where the package is not installed on the workers."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_python_operators_run_without_the_package_on_workers(tmp_path):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {REPO!r})  # the driver can import the package; workers cannot
        from clipstream.session import local_session
        from clipstream.operators.custom import combine_by_key, flat_map_rows
        spark = local_session(cores=2)
        df = spark.createDataFrame([(1, 5), (1, -2), (2, None)], "k int, v long")
        out = combine_by_key(df, ["k"], "v", init=int, combine=max, zero=lambda: 0, result_name="m")
        assert sorted(map(tuple, out.collect())) == [(1, 5), (2, 0)]
        rows = flat_map_rows(df, lambda r: [(r.k,)] if r.v is not None and r.v > 0 else [], "k int").collect()
        assert sorted(r.k for r in rows) == [1]
        print("ok")
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    res = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert res.returncode == 0 and res.stdout.strip().endswith("ok"), res.stderr[-2000:]
