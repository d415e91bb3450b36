"""Composable DataFrame operators of the literacy lakehouse."""
