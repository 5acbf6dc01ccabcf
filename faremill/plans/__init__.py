"""Multi-stage pipelines that persist their results and can resume after an interruption."""
