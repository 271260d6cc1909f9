-- uses: good_vectors
SELECT model, slide, grid_x, grid_y, vector,
       list_sum([attn_w[i] * tanh(list_dot_product(attn_v[i], vector) + attn_b[i])
                 FOR i IN range(1, len(attn_w) + 1)]) AS logit
FROM good_vectors JOIN mil_models USING (extractor)
