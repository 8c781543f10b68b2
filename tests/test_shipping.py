from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from riskloom import shipping
from riskloom.models.base import ConstantModel


def test_broadcast_model_unpickles_without_library_installed(spark):
    broadcast = shipping.broadcast_fitted(ConstantModel(0.25))
    script = "import pickle, sys; sys.modules['riskloom'] = None; print(pickle.load(sys.stdin.buffer).predict([0]))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=Path(broadcast._path).read_bytes(),
        capture_output=True,
    )
    assert result.stdout.split() == [b"[0.25]"]


def test_broadcast_rejects_oversized_object(monkeypatch):
    monkeypatch.setattr(shipping, "MAX_SHIPPED_BYTES", 1000)
    with pytest.raises(ValueError, match="too much to send"):
        shipping.broadcast_fitted(np.zeros(1000))
