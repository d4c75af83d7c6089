"""Preparation of training text: filtering, deduplication, decontamination,
archiving, tokenising and chat formatting, each as Spark jobs."""
