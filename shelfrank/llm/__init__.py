"""Text corpus preprocessing for language-model training. Nothing else in shelfrank depends on this package."""
