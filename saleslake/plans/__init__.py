"""Refresh jobs: run the layers in order and persist them in the table store."""
