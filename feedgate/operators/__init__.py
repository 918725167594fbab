"""DataFrame-to-DataFrame transformations, independent of storage layout and of any particular feed."""
