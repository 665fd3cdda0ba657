"""Statistical estimates: sketches, sampling errors, nonresponse weights and adjusted effects."""
