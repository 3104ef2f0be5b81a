"""An encoder for tests whose vectors depend on the neighbouring tokens."""

import numpy as np


class NeighbourEncoder:
    width = 3
    lowercase = False

    def load(self):
        return self

    def encode(self, texts):
        sizes = [0, *[len(t) for t in texts], 0]
        return np.array([sizes[i : i + 3] for i in range(len(texts))], np.float32).reshape(-1, 3)
