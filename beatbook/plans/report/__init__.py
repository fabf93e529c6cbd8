"""The four report sections: incidents by year, type, block and domestic flag."""
