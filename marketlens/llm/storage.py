"""Intermediate tables of the corpus operators, in the folder that all machines share."""

from marketlens.sources.stored import shared_folder, stored

__all__ = ["shared_folder", "stored"]
