SELECT * FROM facet_options
