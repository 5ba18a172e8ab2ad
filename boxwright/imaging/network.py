"""Inference and weight serialization for a small classifier network trained with MLlib."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from boxwright.imaging.regions import COLOUR_SCALE, MID_GREY, N_FEATURES, ProposalConfig

_EDGE_SHARPNESS = 3.0
_VOTE_WEIGHT = 3.0


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron of (weights, biases) layers: sigmoid hidden layers, softmax output.

    An output index beyond ``names`` is the background class. ``proposals`` configures the region
    proposals that the network classifies.
    """

    names: Sequence[str]
    layers: Sequence[tuple[np.ndarray, np.ndarray]]
    proposals: ProposalConfig = ProposalConfig()

    def classify(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and its probability for each feature row."""
        *hidden_layers, (weights, biases) = self.layers
        for hidden_weights, hidden_biases in hidden_layers:
            features = _sigmoid(features @ hidden_weights + hidden_biases)
        logits = features @ weights + biases
        return logits.argmax(axis=1), 1 / np.exp(
            logits - logits.max(axis=1)[:, None]
        ).sum(axis=1)

    def to_json(self) -> str:
        """Serialize the network to the JSON weights file format."""
        layers = [
            [weights.tolist(), biases.tolist()] for weights, biases in self.layers
        ]
        proposals = self.proposals._asdict()
        return json.dumps(
            {"names": list(self.names), "layers": layers, "proposals": proposals}
        )

    @classmethod
    def from_json(cls, text: str) -> "Network":
        """Deserialize a network from the output of ``to_json``."""
        parsed = json.loads(text)
        layers = [tuple(map(np.array, layer)) for layer in parsed["layers"]]
        return cls(
            parsed["names"], layers, ProposalConfig(**parsed.get("proposals", {}))
        )

    @classmethod
    def pretrained(cls, text: str, names: Sequence[str]) -> "Network":
        """Load network or colour detector weights as a network for ``names``, for fine-tuning.

        A colour detector matches one cube in RGB space per class. Each cube face becomes a hidden
        unit, and a class scores higher than the background when all six of its units are active.
        """
        parsed = json.loads(text)
        if "layers" in parsed:
            if parsed["names"] != list(names):
                raise ValueError(
                    f"the network detects {parsed['names']}, not {list(names)}"
                )
            return cls.from_json(text)
        rgb_by_name = {
            entry["name"].lower(): entry["rgb"] for entry in parsed["classes"]
        }
        colours = np.array(
            [rgb_by_name.get(name.lower(), [MID_GREY] * 3) for name in names]
        )
        face_weights = (
            np.hstack([np.eye(N_FEATURES, 3), -np.eye(N_FEATURES, 3)]) * _EDGE_SHARPNESS
        )
        margin = _EDGE_SHARPNESS * parsed["tolerance"] / COLOUR_SCALE
        face_biases = margin - (colours - MID_GREY) / COLOUR_SCALE @ face_weights[:3]
        weights = _VOTE_WEIGHT * np.eye(len(names), len(names) + 1)
        threshold = 0.5 + _sigmoid(2 * margin) + 4 * _sigmoid(margin)
        hidden = np.tile(face_weights, len(names)), face_biases.ravel()
        return cls(
            names,
            [hidden, (weights.repeat(6, axis=0), -threshold * weights.sum(axis=0))],
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
