"""Financial close pipelines that compose operators into outputs, and the jobs that publish them."""
