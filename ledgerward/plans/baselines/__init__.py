"""Single-feature stroke prediction baselines that a trained model should outperform."""
