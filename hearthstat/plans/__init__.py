"""Multi-stage pipelines that persist each stage's output and can resume between stages."""
